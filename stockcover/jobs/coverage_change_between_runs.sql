-- Run-out dates of the last two planning runs side by side, without the horizon fill.
WITH picked AS (
    SELECT run_id, row_number() OVER (ORDER BY run_date DESC, run_id DESC) AS back FROM planning_runs
), typed AS (
    SELECT l.*, p.back FROM run_ledger l JOIN picked p USING (run_id)
    WHERE p.back <= 2 AND material_type IN ('ZPAK', 'ZRAW')
), balances AS (
    SELECT *,
        sum(qty) OVER w AS b0,
        sum(qty) FILTER (WHERE element <> 'SH') OVER w AS b1,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS b2,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS b3,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS b4
    FROM typed
    WHERE location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
    WINDOW w AS (PARTITION BY back, material ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), outs AS (
    SELECT back, material, s.scenario,
        min(mrp_date) FILTER (WHERE CASE s.scenario WHEN 0 THEN b0 WHEN 1 THEN b1 WHEN 2 THEN b2 WHEN 3 THEN b3 ELSE b4 END < 0.001) AS run_out
    FROM balances, (SELECT unnest([0, 1, 2, 3, 4]) AS scenario) s GROUP BY back, material, s.scenario
), planned AS (
    SELECT material, s.scenario, bool_or(back = 2) AS planned_before, bool_or(back = 1) AS planned_after
    FROM typed, (SELECT unnest([0, 1, 2, 3, 4]) AS scenario) s GROUP BY material, s.scenario
)
SELECT p.material, CAST(p.scenario AS INTEGER) AS scenario, planned_before, planned_after,
    b.run_out AS run_out_before, a.run_out AS run_out_after, CAST(a.run_out - b.run_out AS INTEGER) AS days_moved
FROM planned p
LEFT JOIN outs b ON b.back = 2 AND b.material = p.material AND b.scenario = p.scenario
LEFT JOIN outs a ON a.back = 1 AND a.material = p.material AND a.scenario = p.scenario
