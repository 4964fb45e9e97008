-- Rows whose quantity exceeds ten times the material's median absolute quantity.
WITH r AS (
    SELECT *, CAST(abs(qty) AS DOUBLE) AS size FROM mrp_ledger WHERE qty IS NOT NULL AND qty <> 0
), m AS (
    SELECT material, median(size) AS typical, count(*) AS n FROM r GROUP BY material
)
SELECT r.row_ord, r.material, r.mrp_date, r.element, r.qty, m.typical, r.size / m.typical AS ratio
FROM r JOIN m ON m.material = r.material
WHERE m.n >= 5 AND r.size > 10 * m.typical
