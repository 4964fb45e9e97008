-- Planned materials missing from the master or disagreeing with it.
SELECT DISTINCT l.material, 'no_master' AS issue, CAST(NULL AS VARCHAR) AS ledger_value, CAST(NULL AS VARCHAR) AS master_value
FROM mrp_ledger l WHERE l.material NOT IN (SELECT material FROM material_master)
UNION ALL
SELECT DISTINCT l.material, 'type_differs', l.material_type, m.material_type
FROM mrp_ledger l JOIN material_master m ON m.material = l.material
WHERE l.material_type IS NOT NULL AND l.material_type <> m.material_type
UNION ALL
SELECT DISTINCT l.material, 'unit_differs', l.base_unit, m.base_unit
FROM mrp_ledger l JOIN material_master m ON m.material = l.material
WHERE l.base_unit IS NOT NULL AND l.base_unit <> m.base_unit
