-- How often customers look at freight before they first use it.
-- What sessions_before_first_order returns with its defaults, stated for DuckDB.
WITH taps AS (
    SELECT
        *,
        date_trunc('month', event_timestamp + INTERVAL 330 MINUTE)::DATE AS month,
        try_cast(variable_attr AS JSON) AS attributes,
        if(event_name = 'vehicles_loaded', try_cast(json_extract(attributes, 'vehicle_ids_seq') AS BIGINT[]), NULL)
            AS shown
    FROM app_events
    WHERE app_session_id IS NOT NULL
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
newcomers AS (
    SELECT customer_id, min(created_at) AS first_at
    FROM freight_orders
    WHERE state = 3
        AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
    GROUP BY 1
),
looks AS (
    SELECT
        first_at,
        count(DISTINCT app_session_id) FILTER (event_timestamp < first_at AND list_has_any(shown, [-1, 1159])) AS n
    FROM newcomers
    LEFT JOIN taps USING (customer_id)
    GROUP BY customer_id, first_at
)
SELECT
    date_trunc('month', first_at + INTERVAL 330 MINUTE)::DATE AS month,
    count(*) AS customers,
    sum(n)::BIGINT AS sessions,
    round(avg(n) + 1e-9, 2) AS mean_sessions
FROM looks
GROUP BY 1
