-- Report lines split into sixteen positional fields.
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
)
SELECT file_name, line_no, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14, f15, f16 FROM fields
