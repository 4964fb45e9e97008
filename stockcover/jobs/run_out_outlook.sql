-- Materials whose run-out date lies on or before each week of the chart window.
WITH typed AS (
    SELECT * FROM mrp_ledger WHERE material_type IN ('ZPAK', 'ZRAW')
), balances AS (
    SELECT *,
        sum(qty) OVER w AS b0,
        sum(qty) FILTER (WHERE element <> 'SH') OVER w AS b1,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS b2,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS b3,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS b4
    FROM typed
    WHERE location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
    WINDOW w AS (PARTITION BY material ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), short AS (
    SELECT material, mrp_date, 0 AS scenario FROM balances WHERE b0 < 0.001 UNION ALL
    SELECT material, mrp_date, 1 FROM balances WHERE b1 < 0.001 UNION ALL
    SELECT material, mrp_date, 2 FROM balances WHERE b2 < 0.001 UNION ALL
    SELECT material, mrp_date, 3 FROM balances WHERE b3 < 0.001 UNION ALL
    SELECT material, mrp_date, 4 FROM balances WHERE b4 < 0.001
), grid AS (
    SELECT CAST(d.day AS DATE) AS day, s.scenario
    FROM (SELECT unnest(generate_series(DATE '2026-03-02' - 28, DATE '2026-03-02' + 364, INTERVAL 7 DAY)) AS day) d,
         (SELECT unnest([0, 1, 2, 3, 4]) AS scenario) s
)
SELECT g.day, CAST(g.scenario AS INTEGER) AS scenario, strftime(g.day, '%b-%d') || chr(10) || strftime(g.day, '%Y') AS label,
    (SELECT count(DISTINCT material) FROM typed) AS materials, count(DISTINCT s.material) AS run_out_materials
FROM grid g LEFT JOIN short s ON s.scenario = g.scenario AND s.mrp_date <= g.day
GROUP BY g.day, g.scenario
