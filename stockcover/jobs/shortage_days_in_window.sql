-- Days of the chart window on which the stock netted by date is at or below zero, counted day by day.
WITH dated AS (
    SELECT * FROM mrp_ledger
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
      AND mrp_date IS NOT NULL AND qty IS NOT NULL
), lng AS (
    SELECT material, mrp_date, qty, 0 AS scenario FROM dated UNION ALL
    SELECT material, mrp_date, qty, 1 FROM dated WHERE element <> 'SH' UNION ALL
    SELECT material, mrp_date, qty, 2 FROM dated WHERE element NOT IN ('SH', 'BA') UNION ALL
    SELECT material, mrp_date, qty, 3 FROM dated WHERE element NOT IN ('SH', 'BA', 'BE', 'PA') UNION ALL
    SELECT material, mrp_date, qty, 4 FROM dated WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')
), closing AS (
    SELECT material, scenario, mrp_date, sum(sum(qty)) OVER (PARTITION BY material, scenario ORDER BY mrp_date) AS stock
    FROM lng GROUP BY material, scenario, mrp_date
), days AS (
    SELECT k.material, k.scenario, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT material, scenario FROM closing) k,
         (SELECT unnest(generate_series(DATE '2026-03-02' - 28, DATE '2026-03-02' + 364, INTERVAL 1 DAY)) AS day) d
)
SELECT d.material, CAST(d.scenario AS INTEGER) AS scenario,
    CAST(count(*) FILTER (WHERE c.stock < 0.001) AS INTEGER) AS short_days, min(d.day) FILTER (WHERE c.stock < 0.001) AS first_short_day
FROM days d ASOF LEFT JOIN closing c ON d.material = c.material AND d.scenario = c.scenario AND d.day >= c.mrp_date
GROUP BY d.material, d.scenario
