-- Weekend share, completion score, promoter score, detractors and cancellations under way.
-- What move_outcomes returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT *, shifting_type = 'intra_city' AS in_town, in_town AND order_status = 'completed' AS done
    FROM move_orders
    WHERE package_name NOT ILIKE 'nano%' AND shifting_ts IS NOT NULL
)
SELECT
    date_trunc('month', shifting_ts)::DATE AS month,
    round(avg(if(isodow(shifting_ts) > 5, 100, 0)) FILTER (vendor_id IS NOT NULL AND crn ILIKE 'mov%') + 1e-9, 2)
        AS weekend_pct,
    round(100 * count(*) FILTER (done) / nullif(count(vendor_id) FILTER (in_town), 0) + 1e-9, 2)
        AS completion_score_pct,
    coalesce(
        round(
            (
                avg(CASE classification WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END)
                    FILTER (done AND classification IS NOT NULL)
            )::DECIMAL(20, 10),
            2
        ),
        0
    )::DOUBLE AS nps,
    round(avg(if(classification = 'Detractor', 100, 0)) FILTER (done) + 1e-9, 2) AS detractor_pct,
    round(
        avg(if(order_status = 'cancelled' AND cancelled_by = 'Customer' AND trip_started_ts IS NOT NULL, 100, 0))
            FILTER (in_town AND package_name NOT ILIKE '%nano%') + 1e-9,
        2
    ) AS post_start_cancel_pct
FROM moves
GROUP BY 1
