-- Counted quantities per material and location.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
)
SELECT material, location, CAST(sum(qty) AS DECIMAL(30, 6)) AS net_qty,
    CAST(coalesce(sum(qty) FILTER (WHERE element = 'WB'), 0) AS DECIMAL(30, 6)) AS stock_qty, count(*) AS rows
FROM kept GROUP BY material, location
