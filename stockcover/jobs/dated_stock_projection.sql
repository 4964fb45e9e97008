-- Closing stock per material, scenario and date, netted by date.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), dated AS (SELECT * FROM kept WHERE mrp_date IS NOT NULL AND qty IS NOT NULL), lng AS (
    SELECT material, mrp_date, qty, 0 AS scenario FROM dated UNION ALL
    SELECT material, mrp_date, qty, 1 FROM dated WHERE element <> 'SH' UNION ALL
    SELECT material, mrp_date, qty, 2 FROM dated WHERE element NOT IN ('SH', 'BA') UNION ALL
    SELECT material, mrp_date, qty, 3 FROM dated WHERE element NOT IN ('SH', 'BA', 'BE', 'PA') UNION ALL
    SELECT material, mrp_date, qty, 4 FROM dated WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')
), daily AS (
    SELECT material, scenario, mrp_date, sum(qty) AS day_qty FROM lng GROUP BY material, scenario, mrp_date
)
SELECT material, CAST(scenario AS INTEGER) AS scenario, mrp_date, CAST(day_qty AS DECIMAL(30, 6)) AS day_qty,
    CAST(sum(day_qty) OVER (PARTITION BY material, scenario ORDER BY mrp_date) AS DECIMAL(30, 6)) AS closing_qty
FROM daily
