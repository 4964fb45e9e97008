-- Element codes printed with more than one text.
WITH pairs AS (
    SELECT element, element_text, count(*) AS rows FROM mrp_ledger GROUP BY element, element_text
), codes AS (
    SELECT element, count(*) AS texts, arg_min(element_text, (-rows, element_text)) AS top FROM pairs GROUP BY element
)
SELECT p.element, p.element_text, p.rows, c.texts, lower(trim(p.element_text, ' ')) = lower(trim(c.top, ' ')) AS same_folded
FROM pairs p JOIN codes c ON c.element = p.element WHERE c.texts >= 2
