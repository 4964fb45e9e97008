-- Data lines occurring more than once, with the first occurrence.
WITH fields AS (
    SELECT file_name, line_no, line,
        p[1] AS f1,
        p[2] AS f2,
        p[3] AS f3,
        p[4] AS f4,
        p[5] AS f5,
        p[6] AS f6,
        p[7] AS f7,
        p[8] AS f8,
        p[9] AS f9,
        p[10] AS f10,
        p[11] AS f11,
        p[12] AS f12,
        p[13] AS f13,
        p[14] AS f14,
        p[15] AS f15,
        p[16] AS f16
    FROM (SELECT file_name, line_no, line, string_split(line, '|') AS p FROM mrp_lines)
),
data AS (
    SELECT * FROM fields
    WHERE length(trim(f2, ' ')) = 10 AND substr(trim(f2, ' '), 5, 1) = '-' AND substr(trim(f2, ' '), 8, 1) = '-'
      AND trim(f3, ' ') IS NOT NULL AND trim(f3, ' ') <> 'Material'
)
SELECT line, count(*) AS occurrences, arg_min(file_name, (file_name, line_no)) AS first_file,
    arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM data GROUP BY line HAVING count(*) > 1
