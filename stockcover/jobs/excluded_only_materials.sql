-- In-scope materials with no kept row, and why.
WITH t AS (
    SELECT material,
        NOT coalesce(location IS NOT NULL AND location NOT IN ('DEST', 'DIFF'), false) AS bad_loc,
        NOT coalesce(element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI'), false) AS bad_el
    FROM mrp_ledger WHERE material_type IN ('ZPAK', 'ZRAW')
)
SELECT material, count(*) AS rows,
    concat_ws(',', CASE WHEN bool_or(bad_el) THEN 'element' END, CASE WHEN bool_or(bad_loc) THEN 'location' END) AS reasons
FROM t GROUP BY material HAVING count(*) FILTER (WHERE NOT bad_loc AND NOT bad_el) = 0
