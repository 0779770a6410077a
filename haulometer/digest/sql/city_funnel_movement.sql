-- Whether each city's orders moved because of its leads, its conversion or both, since last month.
-- What city_funnel_movement returns with its defaults, stated for DuckDB.
WITH steps AS (
    SELECT opp_created_ts::DATE AS day, pickup_city_name, tier, true AS is_lead
    FROM move_leads
    WHERE lower(user_flag) = 'normal' AND coalesce(shifting_type, 'intra_city') = 'intra_city'
    UNION ALL
    SELECT created_ts::DATE, pickup_city_name, tier, false
    FROM move_orders
    SEMI JOIN accounts USING (customer_id)
    WHERE lower(user_flag) = 'normal' AND shifting_type = 'intra_city' AND contains(crn, 'MOV')
),
counts AS (
    SELECT
        city,
        count(*) FILTER (is_lead AND month(day) = 7) AS leads,
        count(*) FILTER (NOT is_lead AND month(day) = 7) AS orders,
        count(*) FILTER (is_lead) - leads AS june_leads,
        count(*) FILTER (NOT is_lead) - orders AS june_orders
    FROM steps,
        unnest(
            [
                'Network',
                CASE
                    WHEN pickup_city_name IS NULL THEN '(No city yet)'
                    WHEN tier = 'Tier 1' THEN pickup_city_name
                    ELSE 'Tier 2 (combined)'
                END
            ]
        ) c(city)
    WHERE day BETWEEN '2026-06-01' AND '2026-07-30'
    GROUP BY city
)
SELECT
    city,
    leads,
    orders,
    100 * orders / leads AS conversion_pct,
    100 * leads / nullif(june_leads, 0) - 100 AS leads_change_pct,
    100 * orders / nullif(june_orders, 0) - 100 AS orders_change_pct,
    conversion_pct - 100 * june_orders / nullif(june_leads, 0) AS conversion_change,
    sign(leads_change_pct) * sign(conversion_change) != -1 AS same_direction
FROM counts
WHERE leads > 0
