-- Open receipts and requirements dated before 2026-03-02.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
)
SELECT material, seq, element, mrp_date, CAST(DATE '2026-03-02' - mrp_date AS INTEGER) AS days_late, qty, exception_code
FROM kept WHERE mrp_date < DATE '2026-03-02' AND element NOT IN ('WB', 'LB', 'KB', 'QM', 'SH')
