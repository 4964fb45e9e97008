-- Distinct location and material-type pairs ranked by type, then location.
SELECT CAST(row_number() OVER (ORDER BY material_type ASC NULLS FIRST, location ASC NULLS FIRST) AS INTEGER) AS pos,
    location, material_type
FROM (SELECT DISTINCT location, material_type FROM mrp_ledger)
ORDER BY pos
