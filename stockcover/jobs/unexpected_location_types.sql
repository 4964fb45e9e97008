-- Material types in storage locations the location rules do not expect.
SELECT material_type, location, count(*) AS rows, count(DISTINCT material) AS materials
FROM mrp_ledger
WHERE NOT coalesce(
    location IN ('DEST', 'DIFF')
    OR (material_type IN ('ZRAW', 'ZPAK') AND location = '3002')
    OR (material_type = 'FERT' AND location = '1002')
    OR (material_type = 'HALB' AND location IN ('3002', '1002'))
    OR (material_type IN ('ZCPA', 'ZMRO') AND location IN ('5000', '5001')), false)
GROUP BY material_type, location
