-- Trip-length percentiles for dashboards: every city and month, with totals, from one bounded summary.
-- What approx_move_durations returns with its defaults, stated for DuckDB.
WITH trips AS (
    SELECT
        coalesce(pickup_city_name, 'Unknown') AS own_city,
        strftime(shifting_ts, '%Y-%m') AS own_month,
        date_diff('minute', shifting_started_ts, completed_ts) AS length
    FROM move_orders
    WHERE order_status = 'completed' AND shifting_type = 'intra_city' AND package_name NOT ILIKE 'nano%'
)
SELECT
    coalesce(own_city, '(all)') AS city,
    coalesce(own_month, '(all)') AS period,
    count(*) AS orders,
    quantile_cont(length, 0.5) AS p50_minutes,
    quantile_cont(length, 0.8) AS p80_minutes
FROM trips
WHERE own_month IS NOT NULL AND length IS NOT NULL
GROUP BY CUBE (own_city, own_month)
HAVING count(*) > 0
