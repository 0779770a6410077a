-- How customers, orders and revenue divide between customer types and between routes.
-- What customer_mix returns with its defaults, stated for DuckDB.
WITH done AS (
    SELECT
        *,
        (created_at + INTERVAL 330 MINUTE)::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        if(frequency IN (1, 2, 3, 4), 'Business', 'Personal') AS customer_type
    FROM freight_orders
    LEFT JOIN accounts USING (customer_id)
    WHERE state = 3 AND customer_id IS NOT NULL AND is_internal IS NOT TRUE
),
billed AS (
    SELECT
        month,
        customer_id,
        count(*) OVER (PARTITION BY month) AS all_orders,
        count(DISTINCT customer_id) OVER (PARTITION BY month) AS all_customers,
        coalesce(
            list_max(
                [f.total_fare FOR f IN fares IF f.is_current_fare AND f.fare_reason_code = 'WEIGHT_REVISION_CHANGE']
            ),
            estimated_fare,
            0
        ) AS fare,
        map(['all', 'type', 'route'], ['all', customer_type, coalesce(route_label, 'Unknown')]) AS memberships
    FROM done
    LEFT JOIN routes USING (route_id)
)
SELECT
    month,
    m.key AS dimension,
    m.value AS member,
    count(DISTINCT customer_id) AS customers,
    count(*) AS orders,
    sum(fare) / 100 AS revenue,
    100 * customers / max(all_customers) AS customer_share_pct,
    100 * orders / max(all_orders) AS order_share_pct,
    orders / customers AS orders_per_customer,
    revenue / customers AS revenue_per_customer,
    revenue / orders AS aov
FROM billed, unnest(map_entries(memberships)) u(m)
GROUP BY 1, 2, 3
