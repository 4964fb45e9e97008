-- The ledger in report order with a global position.
SELECT row_number() OVER (ORDER BY row_ord) AS pos, row_ord, material, mrp_date, element, qty
FROM mrp_ledger ORDER BY pos
