-- Maximal runs of short kept rows per material and scenario, with recovery.
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY material ORDER BY row_ord) AS INTEGER) AS seq FROM mrp_ledger
), kept AS (
    SELECT * FROM numbered
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), bal AS (
    SELECT *,
        CAST(sum(qty) OVER w AS DECIMAL(30, 6)) AS b0,
        CAST(sum(qty) FILTER (WHERE element <> 'SH') OVER w AS DECIMAL(30, 6)) AS b1,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS DECIMAL(30, 6)) AS b2,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS DECIMAL(30, 6)) AS b3,
        CAST(sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS DECIMAL(30, 6)) AS b4
    FROM kept
    WINDOW w AS (PARTITION BY material ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lng AS (
    SELECT material, seq, mrp_date, 0 AS scenario, b0 AS balance FROM bal UNION ALL
    SELECT material, seq, mrp_date, 1, b1 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 2, b2 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 3, b3 FROM bal UNION ALL
    SELECT material, seq, mrp_date, 4, b4 FROM bal
), flagged AS (
    SELECT *, coalesce(balance < 0.001, false) AS short FROM lng
), marked AS (
    SELECT *, sum(CASE WHEN short AND NOT coalesce(prev_short, false) THEN 1 ELSE 0 END)
        OVER (PARTITION BY material, scenario ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell,
        lead(seq) OVER (PARTITION BY material, scenario ORDER BY seq) AS next_seq,
        lead(mrp_date) OVER (PARTITION BY material, scenario ORDER BY seq) AS next_date
    FROM (SELECT *, lag(short) OVER (PARTITION BY material, scenario ORDER BY seq) AS prev_short FROM flagged)
), spells AS (
    SELECT material, scenario, spell, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS rows, min(balance) AS min_balance
    FROM marked WHERE short GROUP BY material, scenario, spell
)
SELECT s.material, CAST(s.scenario AS INTEGER) AS scenario, s.start_seq, a.mrp_date AS start_date, s.end_seq,
    CAST(s.rows AS INTEGER) AS rows, s.min_balance, b.next_seq AS recovery_seq, b.next_date AS recovery_date
FROM spells s
JOIN marked a ON a.material = s.material AND a.scenario = s.scenario AND a.seq = s.start_seq
JOIN marked b ON b.material = s.material AND b.scenario = s.scenario AND b.seq = s.end_seq
