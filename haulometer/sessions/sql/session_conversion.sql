-- How many of business customers' sessions end in an order.
-- What session_conversion returns with its defaults, stated for DuckDB.
WITH visits AS (
    SELECT
        date_trunc('month', event_timestamp + INTERVAL 330 MINUTE)::DATE AS month,
        bool_or(event_name = 'order_placed') AS bought
    FROM app_events
    JOIN accounts USING (customer_id)
    WHERE frequency IN (1, 2, 3, 4) AND NOT is_internal
    GROUP BY month, app_session_id
)
SELECT
    month,
    count(*) AS sessions,
    count(*) FILTER (bought) AS ordering_sessions,
    round(100 * ordering_sessions / sessions + 1e-9, 2) AS conversion_pct
FROM visits
GROUP BY month
