-- Whether requests went unserved for lack of drivers or because none accepted, by booking type.
-- What unserved_demand returns with its defaults, stated for DuckDB.
WITH requests AS (
    SELECT *, date_trunc('month', order_time)::DATE AS month, coalesce(order_status, 5) AS status
    FROM heavy_demand
    WHERE tier ILIKE 'tier 1'
        AND vehicle_mapping IN ('9ft', '10ft', '14ft', '17ft', '19ft')
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
)
SELECT
    month,
    CASE
        WHEN so_is_express_booking IS NULL THEN 'spot'
        WHEN NOT so_is_express_booking THEN 'scheduled'
        WHEN so_driver_assignment_type IS NULL THEN 'spot'
        WHEN so_driver_assignment_type = 4 THEN 'tray'
        ELSE 'express'
    END AS booking_type,
    count(*) AS demand,
    count(*) FILTER (fo_driver_id IS NULL AND dispatch.num_batches_created = 0) AS stock_outs,
    count(*) FILTER (fo_driver_id IS NULL AND dispatch.num_batches_created >= 1) AS missed,
    demand - count(fo_driver_id) - stock_outs - missed AS unknown,
    100 * stock_outs / demand AS stock_out_pct,
    100 * missed / demand AS missed_pct
FROM requests
WHERE status IN (4, 5)
GROUP BY 1, 2
