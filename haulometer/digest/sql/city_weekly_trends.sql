-- Thirteen weeks of funnel and cancellation measures per city and for the network, against their own means.
-- What city_weekly_trends returns with its defaults, stated for DuckDB.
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
funnel AS (
    SELECT
        city,
        date_trunc('week', day)::DATE AS week,
        (count(*) FILTER (is_lead))::DOUBLE AS leads,
        count(*) - leads AS orders,
        100 * orders / leads AS conversion_pct
    FROM steps,
        unnest(
            [
                'Network',
                CASE
                    WHEN tier = 'Tier 1' THEN pickup_city_name
                    WHEN pickup_city_name IS NOT NULL THEN 'Tier 2 (combined)'
                END
            ]
        ) c(city)
    GROUP BY 1, 2
    HAVING leads > 0 AND orders > 0
),
supply AS (
    SELECT
        city,
        date_trunc('week', shifting_ts)::DATE AS week,
        avg(if(cancellation_type IN ('CAC', 'PAC', 'PoAC'), 100, 0)) AS cancel_pct,
        avg(if(is_deallocated_post_accept = 1, 100, 0)) AS deallocation_pct
    FROM move_orders,
        unnest(
            [
                'Network',
                CASE
                    WHEN tier = 'Tier 1' THEN pickup_city_name
                    WHEN pickup_city_name IS NOT NULL THEN 'Tier 2 (combined)'
                END
            ]
        ) c(city)
    WHERE shifting_type = 'intra_city' AND is_test_user = 0
    GROUP BY 1, 2
),
measured AS (
    FROM funnel UNPIVOT (value FOR metric IN (leads, orders, conversion_pct))
    UNION ALL
    FROM supply UNPIVOT (value FOR metric IN (cancel_pct, deallocation_pct))
)
SELECT *, value / nullif(avg(value) OVER (PARTITION BY city, metric), 0) - 1 AS versus_mean
FROM measured
WHERE city IS NOT NULL AND week BETWEEN '2026-04-27' AND '2026-07-20'
