-- For how many runs on end, counted back from the last one, each order has carried its message.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY run_date DESC, run_id DESC) AS back FROM planning_runs
), seen AS (
    SELECT DISTINCT material, description, exception_code, back
    FROM run_ledger JOIN numbered USING (run_id) WHERE description IS NOT NULL AND exception_code IS NOT NULL
), gaps AS (
    SELECT s.material, s.description, s.exception_code, min(n.back) AS gap
    FROM (SELECT * FROM seen WHERE back = 1) s, (SELECT back FROM numbered UNION ALL SELECT count(*) + 1 FROM numbered) n
    WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.material = s.material AND x.description = s.description
                      AND x.exception_code = s.exception_code AND x.back = n.back)
    GROUP BY ALL
)
SELECT material, description, exception_code, CAST(gap - 1 AS INTEGER) AS runs, run_id AS first_run_id, run_date AS first_run_date
FROM gaps JOIN numbered ON back = gap - 1
