-- Messages to move an order: stock is looked up anew for each message, over all days that the move touches.
WITH kept AS (
    SELECT row_ord, material, exception_code, qty,
        CASE WHEN mrp_date IS NOT NULL THEN greatest(mrp_date, DATE '2026-03-02') END AS old_date,
        CASE WHEN reschedule_date IS NOT NULL THEN greatest(reschedule_date, DATE '2026-03-02') END AS new_date
    FROM mrp_ledger
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'VI')
), messages AS (SELECT * FROM kept WHERE exception_code IN ('10', '15')),
touched AS (
    SELECT row_ord, material, least(old_date, new_date) AS day FROM messages WHERE old_date <> new_date AND qty IS NOT NULL
    UNION
    SELECT m.row_ord, m.material, k.old_date FROM messages m JOIN kept k ON k.material = m.material
        AND k.old_date >= least(m.old_date, m.new_date) AND k.old_date < greatest(m.old_date, m.new_date)
    WHERE m.old_date <> m.new_date AND m.qty IS NOT NULL
), wanted AS (SELECT DISTINCT material, day FROM touched UNION SELECT DISTINCT material, new_date FROM messages WHERE new_date IS NOT NULL),
stock AS (
    SELECT w.material, w.day, coalesce(sum(k.qty), 0) AS stock
    FROM wanted w LEFT JOIN kept k ON k.material = w.material AND k.old_date <= w.day GROUP BY w.material, w.day
), lowest AS (SELECT row_ord, min(stock) AS low FROM touched JOIN stock USING (material, day) GROUP BY row_ord)
SELECT m.row_ord, m.material, exception_code, qty, old_date, new_date, CAST(stock AS DECIMAL(30, 6)) AS stock_on_new_date,
    CAST(low AS DECIMAL(30, 6)) AS lowest_planned, CAST(low + CASE WHEN new_date > old_date THEN -qty ELSE qty END AS DECIMAL(31, 6)) AS lowest_moved
FROM messages m LEFT JOIN stock s ON s.material = m.material AND s.day = m.new_date LEFT JOIN lowest l ON l.row_ord = m.row_ord
