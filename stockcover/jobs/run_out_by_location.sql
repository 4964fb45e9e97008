-- Run-out dates where each storage location of a material is planned by itself.
WITH kept AS (
    SELECT * FROM mrp_ledger
    WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
      AND element IN ('WB', 'BR', 'AR', 'PA', 'SB', 'QM', 'KB', 'VC', 'VJ', 'VP', 'PP', 'BA', 'BE', 'SH', 'VI')
), balances AS (
    SELECT *,
        sum(qty) OVER w AS b0,
        sum(qty) FILTER (WHERE element <> 'SH') OVER w AS b1,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA')) OVER w AS b2,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA')) OVER w AS b3,
        sum(qty) FILTER (WHERE element NOT IN ('SH', 'BA', 'BE', 'PA', 'SB', 'PP')) OVER w AS b4
    FROM kept
    WINDOW w AS (PARTITION BY material, location ORDER BY row_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT material, location,
    coalesce(min(mrp_date) FILTER (WHERE b0 < 0.001), (SELECT max(mrp_date) FROM kept)) AS safety_stock,
    coalesce(min(mrp_date) FILTER (WHERE b1 < 0.001), (SELECT max(mrp_date) FROM kept)) AS purchase_req,
    coalesce(min(mrp_date) FILTER (WHERE b2 < 0.001), (SELECT max(mrp_date) FROM kept)) AS incoming_po,
    coalesce(min(mrp_date) FILTER (WHERE b3 < 0.001), (SELECT max(mrp_date) FROM kept)) AS forecast_demand,
    coalesce(min(mrp_date) FILTER (WHERE b4 < 0.001), (SELECT max(mrp_date) FROM kept)) AS scheduled_production
FROM balances GROUP BY material, location
