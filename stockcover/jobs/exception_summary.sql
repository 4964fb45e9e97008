-- Exception message counts by code, with text and group.
WITH c AS (
    SELECT exception_code, count(*) AS rows, count(DISTINCT material) AS materials
    FROM mrp_ledger WHERE exception_code IS NOT NULL GROUP BY exception_code
)
SELECT coalesce(c.exception_code, t.exception_code) AS exception_code, t.selection_group, t.exception_text,
    coalesce(c.rows, 0) AS rows, coalesce(c.materials, 0) AS materials
FROM c FULL OUTER JOIN exception_texts t ON t.exception_code = c.exception_code
