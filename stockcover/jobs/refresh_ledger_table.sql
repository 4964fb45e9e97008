-- The stored ledger, numbered per material.
SELECT material, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq, mrp_date, description, exception_code, reschedule_date, qty, reported_qty, base_unit, location, element, element_text, material_type
FROM mrp_ledger
