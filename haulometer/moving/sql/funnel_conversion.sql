-- Leads, booked orders, conversion and order mix by the channel that brought the customer.
-- What funnel_conversion returns with its defaults, stated for DuckDB.
WITH tagged AS (
    SELECT
        *,
        CASE
            WHEN source_details = 'Desktop Website' THEN 'desktop'
            WHEN source_details = 'Mobile Website' THEN 'mobile'
            WHEN source BETWEEN 1 AND 3 THEN 'app'
            WHEN source = 4 THEN 'others'
            ELSE 'mobile'
        END AS own_channel
    FROM move_leads
),
steps AS (
    SELECT opp_created_ts AS happened, own_channel, 1 AS is_lead
    FROM tagged
    WHERE lower(user_flag) = 'normal' AND coalesce(shifting_type, 'intra_city') = 'intra_city'
    UNION ALL
    SELECT
        created_ts,
        coalesce((SELECT arg_max(own_channel, opp_id) FROM tagged t WHERE t.sr_id = o.sr_id), 'mobile'),
        0
    FROM move_orders o
    SEMI JOIN accounts USING (customer_id)
    WHERE lower(user_flag) = 'normal'
        AND shifting_type = 'intra_city'
        AND contains(crn, 'MOV')
        AND coalesce(package_name, '') NOT ILIKE 'nano%'
),
counts AS (
    SELECT
        date_trunc('month', happened)::DATE AS month,
        coalesce(own_channel, 'all') AS channel,
        count(*) FILTER (is_lead = 1) AS leads,
        count(*) FILTER (is_lead = 0) AS orders
    FROM steps
    GROUP BY month, ROLLUP (own_channel)
)
SELECT
    *,
    round(100 * orders / nullif(leads, 0) + 1e-9, 2) AS conversion_pct,
    round(100 * orders / nullif(max(orders) OVER (PARTITION BY month), 0) + 1e-9, 2) AS order_share_pct
FROM counts
