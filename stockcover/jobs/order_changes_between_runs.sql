-- Orders of the last two planning runs that are absent from one of them or differ in date or quantity.
WITH picked AS (
    SELECT run_id, row_number() OVER (ORDER BY run_date DESC, run_id DESC) AS back FROM planning_runs
), orders AS (
    SELECT p.back, material, element, description, count(*) AS n, min(mrp_date) AS day, sum(qty) AS qty
    FROM run_ledger JOIN picked p USING (run_id) WHERE p.back <= 2 AND description IS NOT NULL
    GROUP BY ALL
)
SELECT material, element, description, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
    b.day AS date_before, a.day AS date_after,
    CAST(b.qty AS DECIMAL(30, 6)) AS qty_before, CAST(a.qty AS DECIMAL(30, 6)) AS qty_after
FROM (SELECT * FROM orders WHERE back = 2) b
FULL JOIN (SELECT * FROM orders WHERE back = 1) a USING (material, element, description)
WHERE a.n IS NULL OR b.n IS NULL OR a.day IS DISTINCT FROM b.day OR a.qty IS DISTINCT FROM b.qty
