-- Rows in locations the master has not set up for the material.
SELECT l.material, l.location, count(*) AS rows
FROM mrp_ledger l JOIN material_master m ON m.material = l.material
WHERE l.location IS NOT NULL AND l.location <> '' AND l.location NOT IN ('DEST', 'DIFF')
  AND NOT list_contains(m.storage_locations, l.location)
GROUP BY l.material, l.location
