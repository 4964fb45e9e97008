-- Overlapping or touching items merged into busy blocks per file and lane.
WITH parsed AS (
    SELECT file_name, line_no, line, regexp_split_to_array(b, '[ \t]+') AS p
    FROM (SELECT *, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS b FROM schedule_lines)
    WHERE b <> '' AND NOT starts_with(b, '#')
), typed AS (
    SELECT file_name, line_no, line, len(p) AS n,
        CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(p[1] AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(p[2] AS DATE) END AS end_date,
        CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS INTEGER) END AS lane
    FROM parsed
), reasoned AS (
    SELECT *, CASE WHEN n <> 3 THEN 'fields' WHEN start_date IS NULL THEN 'start_date' WHEN end_date IS NULL THEN 'end_date'
        WHEN lane IS NULL THEN 'lane' WHEN end_date < start_date THEN 'reversed' END AS reason
    FROM typed
), items AS (
    SELECT r.file_name, r.line_no, r.lane, l.item, r.start_date, r.end_date
    FROM reasoned r LEFT JOIN lane_labels l ON l.lane = r.lane WHERE r.reason IS NULL
), gantt AS (
    SELECT *, greatest(start_date, DATE '2026-03-01') AS clip_from, least(end_date, DATE '2026-03-31') AS clip_to
    FROM items WHERE greatest(start_date, DATE '2026-03-01') <= least(end_date, DATE '2026-03-31')
), ordered AS (
    SELECT *, max(end_date) OVER (PARTITION BY file_name, lane ORDER BY start_date, end_date, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM items
), marked AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY file_name, lane ORDER BY start_date, end_date, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
    FROM ordered
)
SELECT file_name, lane, any_value(item) AS item, min(start_date) AS block_from, max(end_date) AS block_to, count(*) AS items
FROM marked GROUP BY file_name, lane, blk
