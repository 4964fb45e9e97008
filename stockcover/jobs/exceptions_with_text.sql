-- Ledger rows with an exception message, with its text and group.
SELECT l.row_ord, l.material, l.seq, l.mrp_date, l.element, l.exception_code, t.selection_group, t.exception_text,
    l.reschedule_date, l.qty
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger) l
LEFT JOIN exception_texts t ON t.exception_code = l.exception_code
WHERE l.exception_code IS NOT NULL
