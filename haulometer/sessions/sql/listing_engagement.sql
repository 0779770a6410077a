-- How the freight option's place in the vehicle list bears on its being chosen.
-- What listing_engagement returns with its defaults, stated for DuckDB.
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
judged AS (
    SELECT
        *,
        least(list_position(shown, -1), list_position(shown, 1159)) - 1 AS place,
        (attributes ->> 'vehicle_id') IN ('-1', '1159') AS on_freight,
        bool_or(event_name = 'vehicle_auto_selected' AND on_freight) OVER visit AS offered,
        bool_or(event_name = 'confirm_clicked' AND on_freight) OVER visit AS taken,
        count(DISTINCT customer_id) FILTER (event_name = 'vehicles_loaded') OVER (PARTITION BY month) AS audience
    FROM taps
    WINDOW visit AS (PARTITION BY month, app_session_id)
)
SELECT
    month,
    least(place, 4)::INT AS position,
    count(DISTINCT app_session_id) AS sessions,
    100 * count(DISTINCT app_session_id) FILTER (offered) / sessions AS default_pct,
    100 * count(DISTINCT app_session_id) FILTER (taken) / sessions AS chosen_pct,
    100 * count(DISTINCT customer_id) / max(audience) AS user_share_pct
FROM judged
WHERE place IS NOT NULL
GROUP BY 1, 2
