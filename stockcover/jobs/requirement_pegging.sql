-- Each requirement's shares with the supply that covers them; uncovered and unused rests have no partner.
WITH kept AS (
    SELECT material, row_ord, mrp_date, qty FROM mrp_ledger
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
      AND mrp_date IS NOT NULL AND qty <> 0
), scale AS (
    SELECT material, row_ord, mrp_date, qty > 0 AS supplies, abs(qty) AS amount,
        sum(abs(qty)) OVER (PARTITION BY material, qty > 0 ORDER BY mrp_date, row_ord, abs(qty) ROWS UNBOUNDED PRECEDING) AS upto
    FROM kept
), s AS (SELECT *, upto - amount AS since FROM scale WHERE supplies),
r AS (SELECT *, upto - amount AS since FROM scale WHERE NOT supplies),
total AS (
    SELECT material, coalesce(sum(amount) FILTER (WHERE supplies), 0) AS supply, coalesce(sum(amount) FILTER (WHERE NOT supplies), 0) AS requirement
    FROM scale GROUP BY material
), pairs AS (
    SELECT r.material, r.row_ord AS requirement_row_ord, s.row_ord AS supply_row_ord, r.mrp_date AS requirement_date, s.mrp_date AS supply_date,
        least(r.upto, s.upto) - greatest(r.since, s.since) AS pegged_qty
    FROM r JOIN s ON r.material IS NOT DISTINCT FROM s.material AND r.since < s.upto AND s.since < r.upto
    UNION ALL
    SELECT r.material, r.row_ord, NULL, r.mrp_date, NULL, r.upto - greatest(r.since, t.supply)
    FROM r JOIN total t ON r.material IS NOT DISTINCT FROM t.material WHERE r.upto > t.supply
    UNION ALL
    SELECT s.material, NULL, s.row_ord, NULL, s.mrp_date, s.upto - greatest(s.since, t.requirement)
    FROM s JOIN total t ON s.material IS NOT DISTINCT FROM t.material WHERE s.upto > t.requirement
)
SELECT material, requirement_row_ord, supply_row_ord, requirement_date, supply_date, CAST(pegged_qty AS DECIMAL(30, 6)) AS pegged_qty,
    CAST(supply_date - requirement_date AS INTEGER) AS days_late
FROM pairs
