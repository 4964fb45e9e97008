-- Coverage computed on the ledger parsed from the report.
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
),
parsed AS (
    SELECT file_name, line_no, line,
        trim(f3, ' ') AS material,
        CASE WHEN regexp_full_match(trim(f2, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(f2, ' ') AS DATE) END AS mrp_date,
        CASE WHEN length(trim(f5, ' ')) > 0 THEN trim(f5, ' ') END AS description,
        CASE WHEN length(trim(f6, ' ')) > 0 THEN trim(f6, ' ') END AS exception_code,
        CASE WHEN year(CASE WHEN regexp_full_match(trim(f7, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(f7, ' ') AS DATE) END) >= 2000 THEN CASE WHEN regexp_full_match(trim(f7, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(f7, ' ') AS DATE) END END AS reschedule_date,
        CASE WHEN right(f8, 1) = ' ' THEN try_cast(coalesce(nullif(regexp_extract(trim(replace(replace(f8, ',', ''), '-', ''), ' '), '^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?', 0), ''), '0') AS DECIMAL(20, 6)) WHEN right(f8, 1) = '-' THEN -try_cast(coalesce(nullif(regexp_extract(trim(replace(replace(f8, ',', ''), '-', ''), ' '), '^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?', 0), ''), '0') AS DECIMAL(20, 6)) END AS qty,
        CASE WHEN right(f9, 1) = ' ' THEN try_cast(coalesce(nullif(regexp_extract(trim(replace(replace(f9, ',', ''), '-', ''), ' '), '^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?', 0), ''), '0') AS DECIMAL(20, 6)) WHEN right(f9, 1) = '-' THEN -try_cast(coalesce(nullif(regexp_extract(trim(replace(replace(f9, ',', ''), '-', ''), ' '), '^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?', 0), ''), '0') AS DECIMAL(20, 6)) END AS reported_qty,
        trim(f10, ' ') AS base_unit, trim(f11, ' ') AS location, trim(f12, ' ') AS element,
        trim(f13, ' ') AS element_text, trim(f14, ' ') AS material_type
    FROM data
),
ledger AS (
    SELECT material, CAST(row_number() OVER (PARTITION BY material ORDER BY file_name, line_no) AS INTEGER) AS seq,
        mrp_date, description, exception_code, reschedule_date, qty, reported_qty, base_unit, location,
        element, element_text, material_type, file_name, line_no
    FROM parsed
),
numbered AS (SELECT * FROM ledger), typed AS (
    SELECT * FROM numbered WHERE material_type IN ('ZPAK', 'ZRAW')
), kept AS (
    SELECT * FROM typed
    WHERE location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), balances AS (
    SELECT *,
        sum(qty) OVER w AS b0,
        sum(qty) FILTER (WHERE element <> 'SH') OVER w AS b1,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS b2,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS b3,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS b4
    FROM kept
    WINDOW w AS (PARTITION BY material ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dates AS (
    SELECT material,
        min(mrp_date) FILTER (WHERE exception_code = '10') AS pull_in_date,
        min(mrp_date) FILTER (WHERE exception_code = '15') AS push_out_date,
        min(mrp_date) FILTER (WHERE exception_code = '20') AS cancel_date,
        min(mrp_date) FILTER (WHERE b0 < 0.001) AS r0,
        min(mrp_date) FILTER (WHERE b1 < 0.001) AS r1,
        min(mrp_date) FILTER (WHERE b2 < 0.001) AS r2,
        min(mrp_date) FILTER (WHERE b3 < 0.001) AS r3,
        min(mrp_date) FILTER (WHERE b4 < 0.001) AS r4
    FROM balances GROUP BY material
), profile AS (
    SELECT material, min(material_type) AS material_type,
        string_agg(DISTINCT location, ',' ORDER BY location) AS locations,
        string_agg(DISTINCT element, ',' ORDER BY element) AS elements,
        string_agg(exception_code, ',' ORDER BY seq) AS exception_codes
    FROM typed GROUP BY material
), horizon AS (
    SELECT max(mrp_date) AS h FROM kept
)
SELECT p.material, p.material_type, p.locations, p.elements, p.exception_codes,
    d.pull_in_date, d.push_out_date, d.cancel_date,
    coalesce(d.r0, (SELECT h FROM horizon)) AS safety_stock,
    coalesce(d.r1, (SELECT h FROM horizon)) AS purchase_req,
    coalesce(d.r2, (SELECT h FROM horizon)) AS incoming_po,
    coalesce(d.r3, (SELECT h FROM horizon)) AS forecast_demand,
    coalesce(d.r4, (SELECT h FROM horizon)) AS scheduled_production
FROM profile p LEFT JOIN dates d ON p.material = d.material
