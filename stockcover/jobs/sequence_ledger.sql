-- Each ledger row's position among its material's rows.
SELECT row_ord, material, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq
FROM mrp_ledger
