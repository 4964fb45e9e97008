-- Stock and receipts against requirements over the 90 days from 2026-03-02.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), w AS (
    SELECT material,
        coalesce(sum(qty) FILTER (WHERE element = 'WB'), 0) AS stock,
        coalesce(sum(qty) FILTER (WHERE qty > 0 AND element <> 'WB'), 0) AS receipts,
        coalesce(-sum(qty) FILTER (WHERE qty < 0), 0) AS requirements
    FROM kept WHERE qty IS NOT NULL AND mrp_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-02' + 90
    GROUP BY material
)
SELECT material, CAST(stock AS DECIMAL(30, 6)) AS stock, CAST(receipts AS DECIMAL(30, 6)) AS receipts,
    CAST(requirements AS DECIMAL(30, 6)) AS requirements,
    CASE WHEN requirements <> 0 THEN CAST(stock + receipts AS DOUBLE) / CAST(requirements AS DOUBLE) END AS ratio
FROM w
