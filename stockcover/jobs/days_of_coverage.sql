-- Days of stock left from 2026-03-02 per material and scenario.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), bal AS (
    SELECT *,
        CAST(sum(qty) OVER w AS DECIMAL(30, 6)) AS b0,
        CAST(sum(qty) FILTER (WHERE element <> 'SH') OVER w AS DECIMAL(30, 6)) AS b1,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS DECIMAL(30, 6)) AS b2,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS DECIMAL(30, 6)) AS b3,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS DECIMAL(30, 6)) AS b4
    FROM kept
    WINDOW w AS (PARTITION BY material ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lng AS (
    SELECT material, seq, mrp_date, 0 AS scenario, b0 AS balance FROM bal UNION ALL
    SELECT material, seq, mrp_date, 1, b1 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 2, b2 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 3, b3 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 4, b4 FROM bal
), ro AS (
    SELECT material, scenario, min(mrp_date) FILTER (WHERE balance < 0.001) AS run_out FROM lng GROUP BY material, scenario
), typed AS (
    SELECT material, min(material_type) AS material_type FROM mrp_ledger WHERE material_type IN ('ZPAK', 'ZRAW') GROUP BY material
), runs AS (
    SELECT t.material, t.material_type, s.scenario, ro.run_out
    FROM typed t CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS scenario) s
    LEFT JOIN ro ON ro.material = t.material AND ro.scenario = s.scenario
), horizon AS (SELECT max(mrp_date) AS h FROM kept)
SELECT material, CAST(scenario AS INTEGER) AS scenario, coalesce(run_out, (SELECT h FROM horizon)) AS run_out_date,
    CAST(coalesce(run_out, (SELECT h FROM horizon)) - DATE '2026-03-02' AS INTEGER) AS days_covered,
    run_out IS NULL AS never_short
FROM runs
