-- How often spot and scheduled moves get a vendor, keep it, and complete or are cancelled.
-- What allocation_quality returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT
        *,
        is_nano_order = 0 AND is_test_user = 0 AS core,
        core AND allocation_channel IN ('Engine', 'Open Pool') AS automatic
    FROM move_orders, unnest(['all', 'SPOT', 'SCHEDULED']) b(bucket)
    WHERE shifting_type = 'intra_city' AND shifting_ts IS NOT NULL AND bucket IN ('all', order_bucket)
)
SELECT
    date_trunc('month', shifting_ts)::DATE AS month,
    bucket,
    count(*) AS orders,
    round(avg(if(is_allocated = 1, 100, 0)) + 1e-9, 2) AS allocation_pct,
    round(avg(if(is_deallocated_post_accept = 1, 100, 0)) + 1e-9, 2) AS deallocation_pct,
    round(avg(if(no_vendor_before_slot = 1, 100, 0)) + 1e-9, 2) AS no_vendor_pct,
    round(avg(if(deallocation_count > 2, 100, 0)) + 1e-9, 2) AS over_two_deallocations_pct,
    round(avg(if(order_status = 'completed', 100, 0)) FILTER (core) + 1e-9, 2) AS completion_pct,
    round(avg(if(cancellation_type = 'CAC', 100, 0)) FILTER (core) + 1e-9, 2) AS cac_pct,
    round(avg(if(cancellation_type = 'PAC', 100, 0)) FILTER (core) + 1e-9, 2) AS pac_pct,
    round(avg(if(cancellation_type = 'PoAC', 100, 0)) FILTER (core) + 1e-9, 2) AS poac_pct,
    round(avg(if(rescheduled_ts IS NOT NULL, 100, 0)) FILTER (core) + 1e-9, 2) AS reschedule_pct,
    round(avg(if(allocation_channel = 'Engine', 100, 0)) FILTER (automatic) + 1e-9, 2) AS engine_pct,
    round(avg(if(allocation_channel = 'Open Pool', 100, 0)) FILTER (automatic) + 1e-9, 2) AS open_pool_pct
FROM moves
GROUP BY 1, 2
