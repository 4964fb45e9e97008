-- Per material: everything seen in the whole ledger.
SELECT material, count(*) AS rows,
    string_agg(DISTINCT element, ',' ORDER BY element) AS elements,
    string_agg(DISTINCT location, ',' ORDER BY location) AS locations,
    string_agg(DISTINCT material_type, ',' ORDER BY material_type) AS material_types,
    string_agg(DISTINCT base_unit, ',' ORDER BY base_unit) AS base_units,
    min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM mrp_ledger GROUP BY material
