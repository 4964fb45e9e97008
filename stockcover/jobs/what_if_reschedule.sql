-- Scenario-0 run-out as planned and with every reschedule and cancel message followed.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), dated AS (
    SELECT *, coalesce(exception_code IN ('10', '15') AND reschedule_date IS NOT NULL, false) AS moved,
        coalesce(exception_code = '20', false) AS cancelled
    FROM kept WHERE mrp_date IS NOT NULL
), planned AS (
    SELECT material, min(mrp_date) FILTER (WHERE b < 0.001) AS run_out FROM (
        SELECT material, mrp_date, sum(qty) OVER (PARTITION BY material ORDER BY mrp_date, row_ord
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM dated) GROUP BY material
), followed AS (
    SELECT material, min(d) FILTER (WHERE b < 0.001) AS run_out FROM (
        SELECT material, d, sum(qty) OVER (PARTITION BY material ORDER BY d, row_ord
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
        FROM (SELECT *, CASE WHEN moved THEN reschedule_date ELSE mrp_date END AS d FROM dated WHERE NOT cancelled)) GROUP BY material
), counts AS (
    SELECT material, count(*) FILTER (WHERE moved) AS moved_rows, count(*) FILTER (WHERE cancelled) AS cancelled_rows
    FROM dated GROUP BY material
)
SELECT c.material, p.run_out AS run_out_planned, f.run_out AS run_out_followed, c.moved_rows, c.cancelled_rows,
    CAST(f.run_out - p.run_out AS INTEGER) AS days_gained
FROM counts c LEFT JOIN planned p ON p.material = c.material LEFT JOIN followed f ON f.material = c.material
