-- Month-to-date orders and allocation per city against half a year of earlier weeks.
-- What trailing_week_baseline returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT city, shifting_ts::DATE AS day, if(is_allocated = 1, 100, 0) AS allocated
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
    WHERE shifting_type = 'intra_city' AND is_test_user = 0 AND city IS NOT NULL
),
this_month AS (
    SELECT city, count(*) AS so_far, avg(allocated) AS allocation_pct
    FROM moves
    WHERE day BETWEEN '2026-07-01' AND '2026-07-30'
    GROUP BY city
),
weeks AS (
    SELECT city, count(*) AS n, avg(allocated) AS rate
    FROM moves
    WHERE day BETWEEN '2026-01-19' AND '2026-07-19'
    GROUP BY city, date_trunc('week', day)
)
SELECT
    city,
    coalesce(so_far, 0) AS orders,
    coalesce(sum(n), 0) / 26 * 30 / 7 AS orders_baseline,
    allocation_pct,
    median(rate) AS allocation_baseline
FROM this_month
FULL JOIN weeks USING (city)
GROUP BY city, so_far, allocation_pct
