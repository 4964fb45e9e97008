-- Lowest projected balance per material and scenario, and where it is first reached.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), bal AS (
    SELECT *,
        CAST(sum(qty) OVER w AS DECIMAL(30, 6)) AS b0,
        CAST(sum(qty) FILTER (WHERE element <> 'SH') OVER w AS DECIMAL(30, 6)) AS b1,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS DECIMAL(30, 6)) AS b2,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS DECIMAL(30, 6)) AS b3,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS DECIMAL(30, 6)) AS b4
    FROM kept
    WINDOW w AS (PARTITION BY material ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lng AS (
    SELECT material, seq, mrp_date, 0 AS scenario, b0 AS balance FROM bal UNION ALL
    SELECT material, seq, mrp_date, 1, b1 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 2, b2 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 3, b3 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 4, b4 FROM bal
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY material, scenario ORDER BY balance, seq) AS rn FROM lng WHERE balance IS NOT NULL
)
SELECT material, CAST(scenario AS INTEGER) AS scenario, balance AS min_balance, seq AS at_seq, mrp_date AS at_date
FROM ranked WHERE rn = 1
