-- Stage lengths, edits and add-ons of completed moves in each comparison period and segment.
-- What digest_trip_edits returns with its defaults, stated for DuckDB.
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
),
moves AS (
    SELECT
        *,
        [m FOR m IN coalesce(modifications, []) IF m.category IN ('Locations', 'Items', 'AddOns', 'ShiftingTime')]
            AS made
    FROM move_orders, unnest(['all', 'nn', 'nano']) s(segment)
    WHERE order_status = 'completed'
        AND shifting_type = 'intra_city'
        AND (segment = 'all' OR (segment = 'nano') = (package_name ILIKE 'nano%'))
),
lengths AS (
    SELECT
        period,
        segment,
        quantile_cont(date_diff('minute', vendor_accepted_ts, supervisor_accepted_ts), 0.8) AS p80_accept,
        quantile_cont(date_diff('minute', supervisor_accepted_ts, trip_started_ts), 0.8) AS p80_prepare,
        quantile_cont(date_diff('minute', trip_started_ts, shifting_started_ts), 0.8) AS p80_travel,
        quantile_cont(date_diff('minute', shifting_started_ts, pickup_completed_ts), 0.8) AS p80_pickup,
        quantile_cont(date_diff('minute', pickup_completed_ts, completed_ts), 0.8) AS p80_deliver,
        quantile_cont(date_diff('minute', shifting_started_ts, completed_ts), 0.8) AS p80_trip
    FROM moves
    JOIN periods ON shifting_ts::DATE BETWEEN opens AND closes
    GROUP BY 1, 2
),
changes AS (
    SELECT
        period,
        segment,
        avg(if(len(made) > 0, 100, 0)) AS edited_pct,
        avg(if('Locations' IN [m.category FOR m IN made], 100, 0)) AS location_pct,
        avg(if(len([m FOR m IN made IF m.source NOT IN ('customer', 'customer_app_webview')]) > 0, 100, 0))
            AS support_pct,
        avg(if(len(add_ons) > 0, 100, 0)) AS addon_pct,
        100 * sum(len([m FOR m IN made IF m.order_phase IN ('after_shifting_started', 'after_pickup_completed')]))
            / nullif(sum(len(made)), 0) AS late_edit_pct
    FROM moves
    JOIN periods ON created_ts::DATE BETWEEN opens AND closes
    GROUP BY 1, 2
)
SELECT *
FROM lengths
JOIN changes USING (period, segment)
