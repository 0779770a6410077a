-- The funnel of the original review: one order per request, in channels that may overlap.
-- What first_order_funnel returns with its defaults, stated for DuckDB.
WITH firsts AS (
    SELECT DISTINCT ON (sr_id) *
    FROM move_orders
    SEMI JOIN accounts USING (customer_id)
    WHERE user_flag = 'normal' AND shifting_type = 'intra_city' AND order_status != 'cancelled'
    ORDER BY created_ts, order_id
),
enquiries AS (
    SELECT *
    FROM move_leads
    WHERE user_flag = 'normal' AND shifting_type = 'intra_city'
),
steps AS (
    SELECT opp_created_ts AS happened, source, source_details, true AS is_lead
    FROM enquiries
    UNION ALL
    SELECT created_ts, source, source_details, false
    FROM firsts
    LEFT JOIN (SELECT DISTINCT ON (sr_id) * FROM enquiries ORDER BY opp_id DESC) USING (sr_id)
),
counts AS (
    SELECT
        date_trunc('month', happened)::DATE AS month,
        channel,
        count(*) FILTER (is_lead) AS leads,
        count(*) FILTER (NOT is_lead) AS orders
    FROM steps, unnest(['all', 'app', 'others', 'desktop', 'mobile']) c(channel)
    WHERE CASE channel
        WHEN 'app' THEN source BETWEEN 1 AND 3
        WHEN 'others' THEN source = 4
        WHEN 'desktop' THEN source_details = 'Desktop Website'
        WHEN 'mobile' THEN source_details = 'Mobile Website'
        ELSE true
    END
    GROUP BY 1, 2
)
SELECT
    *,
    round(100 * orders / nullif(leads, 0) + 1e-9, 2) AS conversion_pct,
    round(100 * orders / nullif(max(orders) OVER (PARTITION BY month), 0) + 1e-9, 2) AS order_share_pct
FROM counts
