-- Orders, completion and deallocation per city and move size against their own six-month baselines.
-- What city_size_grid returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT
        *,
        CASE WHEN tier = 'Tier 1' THEN pickup_city_name WHEN pickup_city_name IS NOT NULL THEN 'Tier 2 (combined)' END
            AS city,
        CASE regexp_extract(lower(package_name), '^(nano|micro|1 rk|[1-5] bhk)')
            WHEN 'nano' THEN 'Nano/Micro'
            WHEN 'micro' THEN 'Nano/Micro'
            WHEN '1 rk' THEN '1BHK'
            WHEN '1 bhk' THEN '1BHK'
            WHEN '2 bhk' THEN '2BHK'
            WHEN '3 bhk' THEN '3BHK'
            WHEN '4 bhk' THEN '4+BHK'
            WHEN '5 bhk' THEN '4+BHK'
        END AS size
    FROM move_orders
    WHERE shifting_type = 'intra_city'
),
amounts AS (
    SELECT
        city,
        size,
        'orders' AS metric,
        created_ts AS dated,
        1 AS amount
    FROM moves
    SEMI JOIN accounts USING (customer_id)
    WHERE lower(user_flag) = 'normal' AND contains(crn, 'MOV')
    UNION ALL
    SELECT city, size, 'completion_pct', shifting_ts, if(order_status = 'completed', 100, 0)
    FROM moves
    WHERE is_test_user = 0
    UNION ALL
    SELECT city, size, 'deallocation_pct', shifting_ts, if(is_deallocated_post_accept = 1, 100, 0)
    FROM moves
    WHERE is_test_user = 0
),
monthly AS (
    SELECT city, size, metric, month(dated) = 7 AS is_now, if(metric = 'orders', count(*), avg(amount)) AS v
    FROM amounts
    WHERE city IS NOT NULL AND size IS NOT NULL AND year(dated) = 2026 AND month(dated) <= 7 AND day(dated) <= 30
    GROUP BY city, size, metric, month(dated)
),
grid AS (
    SELECT
        city,
        size,
        metric,
        coalesce(max(v) FILTER (is_now), if(metric = 'orders', 0, NULL)) AS value,
        avg(v) FILTER (NOT is_now) AS baseline,
        (count(*) FILTER (NOT is_now))::INT AS months_present
    FROM monthly
    GROUP BY 1, 2, 3
)
SELECT
    *,
    NOT EXISTS (SELECT 1 FROM grid o WHERE (o.city, o.size, o.metric) = (g.city, g.size, 'orders') AND o.value >= 30)
        AS thin,
    if(baseline != 0, round(value - baseline, 9) * if(metric = 'deallocation_pct', -1, 1) < 0, NULL) AS worse
FROM grid g
