-- Weekly receipts and requirements per material.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), dated AS (SELECT * FROM kept WHERE mrp_date IS NOT NULL AND qty IS NOT NULL)
SELECT material, CAST(date_trunc('week', mrp_date) AS DATE) AS week_start,
    CAST(coalesce(sum(qty) FILTER (WHERE qty > 0), 0) AS DECIMAL(30, 6)) AS receipts,
    CAST(coalesce(sum(qty) FILTER (WHERE qty < 0), 0) AS DECIMAL(30, 6)) AS requirements,
    CAST(sum(qty) AS DECIMAL(30, 6)) AS net, count(*) AS rows
FROM dated GROUP BY material, date_trunc('week', mrp_date)
