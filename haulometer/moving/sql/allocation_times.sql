-- How long allocation takes, how far crews drive empty or off the address, and supervisor changes.
-- What allocation_times returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT
        *,
        is_nano_order = 0 AND is_test_user = 0 AS core,
        order_status = 'completed' AS done,
        done
            AND is_test_user = 0
            AND NOT regexp_full_match(package_name, 'Nano Shifting( Medium| Large)?') AS supervised
    FROM move_orders, unnest(['all', 'SPOT', 'SCHEDULED']) b(bucket)
    WHERE shifting_type = 'intra_city' AND shifting_ts IS NOT NULL AND bucket IN ('all', order_bucket)
)
SELECT
    date_trunc('month', shifting_ts)::DATE AS month,
    bucket,
    quantile_cont(allocation_tat_minutes, 0.8) FILTER (is_allocated = 1) AS p80_allocation,
    quantile_cont(allocation_tat_minutes, 0.8) FILTER (is_allocated = 1 AND shifting_ts::DATE - created_ts::DATE <= 2)
        AS p80_allocation_near,
    quantile_cont(dry_run_distance_kms, 0.75) FILTER (core) AS p75_dry_run,
    quantile_cont(pickup_km_deviation, 0.8) FILTER (core AND done) AS p80_pickup_deviation,
    quantile_cont(drop_km_deviation, 0.8) FILTER (core AND done) AS p80_drop_deviation,
    round(avg(if(is_supervisor_changed = 1, 100, 0)) FILTER (supervised) + 1e-9, 2) AS supervisor_changed_pct,
    round(avg(if(is_supervisor_changed_post_trip = 1, 100, 0)) FILTER (supervised) + 1e-9, 2) AS changed_post_trip_pct
FROM moves
GROUP BY 1, 2
