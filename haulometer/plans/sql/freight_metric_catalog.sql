-- Publish the freight metrics and return the one asked for, or else the four headline rates of online orders.
-- What freight_metric_catalog returns with its defaults, stated for DuckDB.
WITH business AS (
    SELECT customer_id
    FROM accounts
    WHERE frequency IN (1, 2, 3, 4) AND NOT is_internal
),
booked AS (
    SELECT order_id, customer_id, state, date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month
    FROM freight_orders
),
active AS (
    SELECT DISTINCT customer_id, month
    FROM booked
    JOIN business USING (customer_id)
    WHERE state = 3
),
shared AS (
    SELECT month, count(DISTINCT order_id) AS n
    FROM booked
    JOIN batch_links USING (order_id)
    WHERE state = 3
    GROUP BY month, batch_id
    HAVING n > 1
),
visits AS (
    SELECT
        date_trunc('month', event_timestamp + INTERVAL 330 MINUTE)::DATE AS month,
        bool_or(event_name = 'order_placed') AS bought
    FROM app_events
    JOIN business USING (customer_id)
    GROUP BY month, app_session_id
),
parts(month, metric, numerator, denominator) AS (
    SELECT month, 'total_fulfilment_pct', count(*) FILTER (state = 3), count(*)
    FROM booked
    JOIN business USING (customer_id)
    GROUP BY 1
    UNION ALL
    SELECT month, 'avg_orders_per_trip', sum(n)::BIGINT, count(*)
    FROM shared
    GROUP BY 1
    UNION ALL
    SELECT month, 'business_session_conversion', count(*) FILTER (bought), count(*)
    FROM visits
    GROUP BY 1
    UNION ALL
    SELECT a.month, 'm1_business_retention_pct', count(b.month), count(*)
    FROM active a
    LEFT JOIN active b ON b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY 1
)
SELECT *, round(if(metric = 'avg_orders_per_trip', 1, 100) * numerator / denominator + 1e-9, 2) AS value
FROM parts
