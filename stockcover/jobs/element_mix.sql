-- Rows and quantities per material and element over the whole ledger.
SELECT material, element, count(*) AS rows, CAST(sum(qty) AS DECIMAL(30, 6)) AS total_qty,
    count(*) FILTER (WHERE qty IS NULL) AS null_qty, count(*) FILTER (WHERE qty > 0) AS receipts,
    count(*) FILTER (WHERE qty < 0) AS requirements
FROM mrp_ledger GROUP BY material, element
