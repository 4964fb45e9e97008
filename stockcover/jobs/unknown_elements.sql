-- Element codes no scenario rule knows.
SELECT element, count(*) AS rows, count(DISTINCT material) AS materials, CAST(sum(qty) AS DECIMAL(30, 6)) AS qty_sum
FROM mrp_ledger WHERE element NOT IN ('WB', 'LB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'FH', 'SH', 'DD', 'VI') OR element IS NULL GROUP BY element
