-- How revenue divides between the vendor tiers.
-- What revenue_by_vendor_tier returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT
        date_trunc('month', completed_ts)::DATE AS month,
        total_order_fare AS fare,
        first(coalesce(vendor_bucket_type, 'New'))
            OVER (PARTITION BY month, vendor_id ORDER BY completed_ts DESC, order_id DESC) AS last_tier
    FROM move_orders
    WHERE order_status = 'completed'
        AND shifting_type = 'intra_city'
        AND package_name NOT ILIKE 'nano%'
        AND vendor_id IS NOT NULL
        AND completed_ts IS NOT NULL
)
SELECT
    month,
    round(100 * sum(fare) FILTER (last_tier = 'GoldPlus') / nullif(sum(fare), 0) + 1e-9, 2) AS goldplus_pct,
    round(100 * sum(fare) FILTER (last_tier = 'Gold') / nullif(sum(fare), 0) + 1e-9, 2) AS gold_pct,
    round(100 * sum(fare) FILTER (last_tier = 'Silver') / nullif(sum(fare), 0) + 1e-9, 2) AS silver_pct,
    round(100 * sum(fare) FILTER (last_tier = 'Bronze') / nullif(sum(fare), 0) + 1e-9, 2) AS bronze_pct,
    round(100 * sum(fare) FILTER (last_tier = 'New') / nullif(sum(fare), 0) + 1e-9, 2) AS new_pct
FROM moves
GROUP BY month
