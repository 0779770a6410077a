-- Exact percentiles of the minutes that completed moves spend in each stage.
-- What stage_durations returns with its defaults, stated for DuckDB.
SELECT
    date_trunc('month', shifting_ts)::DATE AS month,
    round(quantile_cont(date_diff('minute', vendor_accepted_ts, supervisor_accepted_ts), 0.8), 1) AS p80_accept,
    round(quantile_cont(date_diff('minute', supervisor_accepted_ts, trip_started_ts), 0.8), 1) AS p80_prepare,
    round(quantile_cont(date_diff('minute', trip_started_ts, shifting_started_ts), 0.8), 1) AS p80_travel,
    round(quantile_cont(date_diff('minute', shifting_started_ts, pickup_completed_ts), 0.8), 1) AS p80_pickup,
    round(quantile_cont(date_diff('minute', pickup_completed_ts, completed_ts), 0.8), 1) AS p80_deliver,
    round(quantile_cont(date_diff('minute', shifting_started_ts, completed_ts), 0.5), 1) AS p50_trip,
    round(quantile_cont(date_diff('minute', shifting_started_ts, completed_ts), 0.8), 1) AS p80_trip
FROM move_orders
WHERE order_status = 'completed'
    AND shifting_type = 'intra_city'
    AND package_name NOT ILIKE 'nano%'
    AND shifting_ts IS NOT NULL
GROUP BY 1
