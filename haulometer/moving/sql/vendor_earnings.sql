-- How many vendors work, and what the typical and the busy one earns.
-- What vendor_earnings returns with its defaults, stated for DuckDB.
WITH per_vendor AS (
    SELECT
        date_trunc('month', updated_ts)::DATE AS month,
        vendor_id,
        sum(vendor_order_fare)::DOUBLE AS earned,
        count(*) AS moves
    FROM move_orders
    WHERE order_status = 'completed' AND is_nano_order = 0 AND shifting_type = 'intra_city'
    GROUP BY 1, 2
)
SELECT
    month,
    sum(moves)::BIGINT AS orders,
    count(vendor_id) AS active_vendors,
    round(quantile_cont(earned, 0.5) + 1e-7, 2) AS p50_earnings,
    round(quantile_cont(earned, 0.8) + 1e-7, 2) AS p80_earnings,
    round(quantile_cont(moves, 0.5), 2) AS p50_orders,
    round(quantile_cont(moves, 0.8), 2) AS p80_orders
FROM per_vendor
GROUP BY month
