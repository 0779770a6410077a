-- Where sessions drop out between seeing freight and booking it, by kind of customer and variant.
-- What session_funnel returns with its defaults, stated for DuckDB.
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
steps AS (
    SELECT
        *,
        if(
            EXISTS (
                SELECT 1
                FROM freight_orders o
                WHERE o.customer_id = t.customer_id AND state = 3 AND created_at <= event_timestamp
            ),
            'repeat',
            'new'
        ) AS customer_tag,
        CASE
            WHEN (attributes ->> 'variant_name') IN ('Target Group', 'TG', 'TG1') THEN 'test'
            WHEN (attributes ->> 'variant_name') IN ('Control Group', 'control', 'Control') THEN 'control'
            ELSE 'none'
        END AS variant
    FROM taps t
    WHERE list_has_any(shown, [-1, 1159]) OR event_name IN ('quote_viewed', 'booknow_clicked')
)
SELECT
    month,
    customer_tag,
    variant,
    count(DISTINCT app_session_id) FILTER (event_name = 'vehicles_loaded') AS view_sessions,
    count(DISTINCT app_session_id) FILTER (event_name = 'quote_viewed') AS quote_sessions,
    count(DISTINCT app_session_id) FILTER (event_name = 'booknow_clicked') AS book_sessions,
    quote_sessions / nullif(view_sessions, 0) AS view_to_quote,
    book_sessions / nullif(quote_sessions, 0) AS quote_to_book,
    book_sessions / nullif(view_sessions, 0) AS view_to_book
FROM steps
GROUP BY 1, 2, 3
