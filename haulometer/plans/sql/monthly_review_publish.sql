-- Publish the monthly review, and return the shown metrics as read back from it.
-- What monthly_review_publish returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT
        *,
        date_trunc('month', shifting_ts)::DATE AS due,
        package_name NOT ILIKE 'nano%' AS full_service,
        order_status = 'completed' AS done
    FROM move_orders
    WHERE shifting_type = 'intra_city'
),
published(month, metric, value) AS (
    SELECT date_trunc('month', opp_created_ts)::DATE, 'leads_overall_intra_city', count(*)::DOUBLE
    FROM move_leads
    WHERE lower(user_flag) = 'normal' AND coalesce(shifting_type, 'intra_city') = 'intra_city'
    GROUP BY 1
    UNION ALL
    SELECT due, 'allocation_pct', round(avg(if(is_allocated = 1, 100, 0)) + 1e-9, 2)
    FROM moves
    GROUP BY 1
    UNION ALL
    SELECT due, 'completion_score_pct', round(100 * count(*) FILTER (done) / nullif(count(vendor_id), 0) + 1e-9, 2)
    FROM moves
    WHERE full_service
    GROUP BY 1
    UNION ALL
    SELECT
        due,
        'p80_trip_duration',
        round(quantile_cont(date_diff('minute', shifting_started_ts, completed_ts), 0.8), 1)
    FROM moves
    WHERE full_service AND done
    GROUP BY 1
    UNION ALL
    SELECT date_trunc('month', updated_ts)::DATE, 'aov', round(avg(coalesce(total_order_fare, 0)) + 1e-9)
    FROM moves
    WHERE full_service AND done AND is_test_user = 0
    GROUP BY 1
)
SELECT *
FROM published
WHERE month IS NOT NULL
