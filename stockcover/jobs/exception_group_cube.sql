-- Exception messages over every combination of selection group and material type.
SELECT CAST(grouping(t.selection_group, l.material_type) AS INTEGER) AS grouping_id, t.selection_group, l.material_type,
    count(*) AS messages, count(DISTINCT l.material) AS materials
FROM mrp_ledger l LEFT JOIN exception_texts t ON t.exception_code = l.exception_code
WHERE l.exception_code IS NOT NULL
GROUP BY CUBE (t.selection_group, l.material_type)
