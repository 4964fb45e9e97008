-- Groups of ledger rows identical apart from row_ord.
SELECT min(row_ord) AS first_row_ord, material, element, mrp_date, qty, count(*) AS copies
FROM mrp_ledger
GROUP BY material, mrp_date, description, exception_code, reschedule_date, qty, reported_qty, base_unit, location,
    element, element_text, material_type
HAVING count(*) >= 2
