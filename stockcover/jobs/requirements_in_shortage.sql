-- Requirements dated inside a shortage: every requirement is compared with every run of short days of its material.
WITH kept AS (
    SELECT *, greatest(mrp_date, DATE '2026-03-02') AS day FROM mrp_ledger
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'VI')
      AND mrp_date IS NOT NULL AND qty IS NOT NULL
), days AS (
    SELECT material, day, sum(sum(qty)) OVER (PARTITION BY material ORDER BY day) AS stock FROM kept GROUP BY material, day
), changes AS (
    SELECT *, stock < 0.001 AS short, count(*) FILTER (WHERE stock >= 0.001) OVER (PARTITION BY material ORDER BY day) AS spell FROM days
), shortages AS (
    SELECT material, min(day) AS short_from, min(stock) AS lowest_stock,
        (SELECT min(d.day) FROM days d WHERE d.material = c.material AND d.stock >= 0.001 AND d.day > min(c.day)) AS recovery_date
    FROM changes c WHERE short GROUP BY material, spell
)
SELECT row_ord, k.material, element, description, qty, day AS need_date, short_from, recovery_date,
    CAST(lowest_stock AS DECIMAL(30, 6)) AS lowest_stock, CAST(recovery_date - day AS INTEGER) AS wait_days
FROM kept k JOIN shortages s ON k.material = s.material AND day >= short_from AND (recovery_date IS NULL OR day < recovery_date)
WHERE qty < 0
