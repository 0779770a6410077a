-- Allocation, cancellations and deviations in each comparison period, segment and booking bucket.
-- What digest_allocation returns with its defaults, stated for DuckDB.
WITH periods(period, opens, closes) AS (
    VALUES
        ('mtd_this', DATE '2026-07-01', DATE '2026-07-30'),
        ('mtd_last', '2026-06-01', '2026-06-30'),
        ('wtd_this', '2026-07-27', '2026-07-30'),
        ('wtd_last', '2026-07-20', '2026-07-23'),
        ('lastwk', '2026-07-20', '2026-07-26')
    UNION ALL
    SELECT kind || back, make_date(2026, 7 - back, 1) AS day_one, least(last_day(day_one), day_one + more_days)
    FROM range(1, 7) b(back), (VALUES ('m', 29), ('f', 30)) k(kind, more_days)
)
SELECT
    period,
    segment,
    bucket,
    avg(if(is_allocated = 1, 100, 0)) AS allocation_pct,
    avg(if(is_deallocated_post_accept = 1, 100, 0)) AS deallocation_pct,
    avg(if(order_status = 'completed', 100, 0)) AS completion_pct,
    avg(if(cancellation_type = 'CAC', 100, 0)) AS cac_pct,
    avg(if(cancellation_type = 'PAC', 100, 0)) AS pac_pct,
    avg(if(cancellation_type = 'PoAC', 100, 0)) AS poac_pct,
    cac_pct + pac_pct + poac_pct AS cancel_pct,
    avg(if(no_vendor_before_slot = 1, 100, 0)) AS no_vendor_pct,
    100 * count(rescheduled_ts) / count(*) AS reschedule_pct,
    avg(if(deallocation_count > 2, 100, 0)) AS over_two_deallocations_pct,
    quantile_cont(dry_run_distance_kms, 0.75) AS p75_dry_run,
    quantile_cont(allocation_tat_minutes, 0.8) FILTER (is_allocated = 1) AS p80_allocation,
    quantile_cont(pickup_km_deviation, 0.8) FILTER (order_status = 'completed') AS p80_pickup_deviation,
    quantile_cont(drop_km_deviation, 0.8) FILTER (order_status = 'completed') AS p80_drop_deviation,
    avg(if(is_supervisor_changed = 1, 100, 0)) FILTER (order_status = 'completed') AS supervisor_changed_pct
FROM move_orders
JOIN periods ON shifting_ts::DATE BETWEEN opens AND closes,
    unnest(['all', 'nn', 'nano']) s(segment),
    unnest(['all', 'SPOT', 'SCHEDULED']) b(bucket)
WHERE shifting_type = 'intra_city'
    AND is_test_user = 0
    AND bucket IN ('all', order_bucket)
    AND (segment = 'all' OR (segment = 'nano') = (is_nano_order = 1))
GROUP BY 1, 2, 3
