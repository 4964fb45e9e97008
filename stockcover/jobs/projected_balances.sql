-- Kept ledger rows with running balances under scenarios 0 to 4 (DuckDB).
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY material ORDER BY row_ord) AS seq
    FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW')
      AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
)
SELECT material, CAST(seq AS INTEGER) AS seq, mrp_date, element, location, qty, reported_qty,
    CAST(sum(qty) OVER w AS DECIMAL(30, 6)) AS balance_0,
    CAST(sum(qty) FILTER (WHERE element <> 'SH') OVER w AS DECIMAL(30, 6)) AS balance_1,
    CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS DECIMAL(30, 6)) AS balance_2,
    CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS DECIMAL(30, 6)) AS balance_3,
    CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS DECIMAL(30, 6)) AS balance_4
FROM kept
WINDOW w AS (PARTITION BY material ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
