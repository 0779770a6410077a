-- Business demand in the monthly freight product review.
-- What freight_product_review returns with its defaults, stated for DuckDB.
WITH business AS (
    SELECT customer_id FROM accounts WHERE frequency BETWEEN 1 AND 4 AND NOT is_internal
),
done AS (
    SELECT customer_id, created_at, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE state = 3 AND customer_id IN (FROM business)
),
steps AS (
    SELECT
        *,
        date_trunc('month', event_timestamp + INTERVAL 330 MINUTE)::DATE AS month,
        try_cast(json_extract(try_cast(variable_attr AS JSON), 'vehicle_ids_seq') AS BIGINT[]) AS shown,
        event_name = 'vehicles_loaded' AND list_has_any(shown, [-1, 1159]) AS is_view
    FROM app_events
    WHERE customer_id IN (FROM business)
),
reach AS (
    SELECT
        month,
        count(DISTINCT app_session_id) FILTER (is_view) AS viewed,
        count(DISTINCT app_session_id) FILTER (event_name = 'quote_viewed') AS quoted,
        count(DISTINCT app_session_id) FILTER (event_name = 'booknow_clicked') AS clicked
    FROM steps
    GROUP BY month
),
newcomers AS (
    SELECT f.month, count(DISTINCT app_session_id) AS looks
    FROM (SELECT customer_id, min(created_at) AS first_at, min(month) AS month FROM done GROUP BY 1) f
    LEFT JOIN (FROM steps WHERE is_view) s ON s.customer_id = f.customer_id AND event_timestamp < first_at
    GROUP BY f.customer_id, f.month
),
standing AS (
    SELECT
        m.month,
        bool_or(d.month = m.month) AS ordered,
        count(*) > 1 AS repeats,
        max(day) FILTER (d.month < m.month) <= m.month - 60 AS was_idle
    FROM (SELECT DISTINCT month FROM done) m
    JOIN done d ON d.month <= m.month
    GROUP BY m.month, customer_id
),
fractions (month, metric, numerator, denominator) AS (
    SELECT month, 'view_to_quote', quoted, viewed FROM reach
    UNION ALL
    SELECT month, 'quote_to_book', clicked, quoted FROM reach
    UNION ALL
    SELECT month, 'sessions_before_order', sum(looks)::BIGINT, count(*) FROM newcomers GROUP BY 1
    UNION ALL
    SELECT month, 'repeat_share', count(*) FILTER (repeats), count(*) FROM standing WHERE ordered GROUP BY 1
    UNION ALL
    SELECT month, 'reactivation', count(*) FILTER (ordered), count(*) FROM standing WHERE was_idle GROUP BY 1
),
shown AS (
    SELECT *, numerator / denominator AS value
    FROM fractions
    WHERE denominator > 0 AND month IN (SELECT month FROM done)
)
SELECT s.*, s.value - earlier.value AS change
FROM shown s
LEFT JOIN shown earlier ON earlier.metric = s.metric AND earlier.month = s.month - INTERVAL 1 MONTH
