-- In how many of business customers' sessions freight is on offer, and how often it is then taken.
-- What serviceable_reach returns with its defaults, stated for DuckDB.
WITH taps AS (
    SELECT
        date_trunc('month', event_timestamp + INTERVAL 330 MINUTE)::DATE AS month,
        app_session_id,
        event_name,
        try_cast(variable_attr AS JSON) AS attributes,
        list_has_any(try_cast(json_extract(attributes, 'vehicle_ids_seq') AS BIGINT[]), [-1, 1159]) AS lists_freight,
        (attributes ->> 'vehicle_id') IN ('-1', '1159') AS on_freight
    FROM app_events
    JOIN accounts USING (customer_id)
    WHERE app_session_id IS NOT NULL AND frequency IN (1, 2, 3, 4) AND NOT is_internal
),
visits AS (
    SELECT
        month,
        bool_or(event_name = 'vehicles_loaded' AND lists_freight) AS offered,
        bool_or(event_name = 'vehicle_auto_selected' AND on_freight) AS preset,
        bool_or(event_name = 'confirm_clicked' AND on_freight) AS taken,
        bool_or(event_name = 'order_placed') AS bought
    FROM taps
    GROUP BY month, app_session_id
    HAVING bool_or(event_name = 'vehicles_loaded')
)
SELECT
    month,
    count(*) AS sessions,
    count(*) FILTER (offered) AS serviceable,
    100 * serviceable / sessions AS serviceable_pct,
    avg(if(preset, 100, 0)) FILTER (offered) AS preselected_pct,
    avg(if(taken, 100, 0)) FILTER (offered) AS chosen_pct,
    avg(if(bought, 100, 0)) FILTER (offered) AS ordered_pct
FROM visits
GROUP BY month
