-- Monthly counted requirements and receipts per category.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), dated AS (SELECT * FROM kept WHERE mrp_date IS NOT NULL AND qty IS NOT NULL)
SELECT m.category, CAST(date_trunc('month', d.mrp_date) AS DATE) AS month,
    CAST(coalesce(-sum(d.qty) FILTER (WHERE d.qty < 0), 0) AS DECIMAL(30, 6)) AS requirements,
    CAST(coalesce(sum(d.qty) FILTER (WHERE d.qty > 0), 0) AS DECIMAL(30, 6)) AS receipts,
    count(DISTINCT d.material) AS materials
FROM dated d LEFT JOIN material_master m ON m.material = d.material
GROUP BY m.category, date_trunc('month', d.mrp_date)
