-- Kept rows asked to be brought forward, postponed or cancelled.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
)
SELECT material, seq, element, mrp_date, reschedule_date,
    CASE exception_code WHEN '10' THEN 'bring forward' WHEN '15' THEN 'postpone' ELSE 'cancel' END AS action,
    CAST(reschedule_date - mrp_date AS INTEGER) AS shift_days, qty
FROM kept WHERE exception_code IN ('10', '15', '20')
