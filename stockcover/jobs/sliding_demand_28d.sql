-- Counted demand in the 28 days from each requirement date.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), dated AS (SELECT * FROM kept WHERE mrp_date IS NOT NULL AND qty IS NOT NULL), req AS (SELECT * FROM dated WHERE qty < 0), days AS (SELECT DISTINCT material, mrp_date FROM req)
SELECT d.material, d.mrp_date, CAST(-sum(r.qty) AS DECIMAL(30, 6)) AS demand_28d, count(*) AS rows_28d
FROM days d JOIN req r ON r.material = d.material AND r.mrp_date BETWEEN d.mrp_date AND d.mrp_date + 27
GROUP BY d.material, d.mrp_date
