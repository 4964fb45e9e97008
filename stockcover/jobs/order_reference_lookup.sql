-- Rows whose reference contains 'po 45', ignoring case and spacing.
SELECT row_ord, material, mrp_date, element, description, qty
FROM mrp_ledger
WHERE description IS NOT NULL
  AND contains(trim(regexp_replace(lower(description), '\s+', ' ', 'g')), 'po 45')
