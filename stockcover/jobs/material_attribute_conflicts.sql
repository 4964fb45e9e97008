-- Materials whose rows disagree on type or unit.
WITH per AS (
    SELECT material, count(*) AS rows,
        count(DISTINCT material_type) AS nt, string_agg(DISTINCT material_type, ',' ORDER BY material_type) AS vt,
        count(DISTINCT base_unit) AS nu, string_agg(DISTINCT base_unit, ',' ORDER BY base_unit) AS vu
    FROM mrp_ledger GROUP BY material
)
SELECT material, 'material_type' AS attribute, vt AS "values", rows FROM per WHERE nt > 1
UNION ALL
SELECT material, 'base_unit', vu, rows FROM per WHERE nu > 1
