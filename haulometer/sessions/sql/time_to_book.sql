-- How long a session that books takes to do so.
-- What time_to_book returns with its defaults, stated for DuckDB.
WITH taps AS (
    SELECT *, min(event_timestamp) FILTER (event_name = 'vehicles_loaded') OVER (PARTITION BY app_session_id) AS began
    FROM app_events
    WHERE app_session_id IS NOT NULL
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
booked AS (
    SELECT began, date_diff('second', began, min(event_timestamp)) AS took
    FROM taps
    WHERE event_name = 'booknow_clicked' AND event_timestamp > began
    GROUP BY app_session_id, began
)
SELECT
    date_trunc('month', began + INTERVAL 330 MINUTE)::DATE AS month,
    count(*) AS sessions,
    median(took) / 60 AS median_minutes
FROM booked
GROUP BY 1
