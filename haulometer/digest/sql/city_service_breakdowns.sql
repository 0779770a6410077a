-- Order value, surge, punctuality, tickets and ratings by city, in three segments and two views.
-- What city_service_breakdowns returns with its defaults, stated for DuckDB.
WITH windows(view, opens, closes) AS (
    SELECT 'grid', make_date(2026, m, 1) AS day_one, least(last_day(day_one), day_one + 29)
    FROM range(1, 8) r(m)
    UNION ALL
    SELECT 'trend', DATE '2026-04-27' + 7 * w::INT AS monday, monday + 6
    FROM range(13) r(w)
),
starts AS (
    SELECT order_id, event_ts, location AS tap
    FROM supervisor_actions
    WHERE action = 'ShiftingStarted'
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY order_id)
),
pickups AS (
    SELECT order_id, shifting_ts, first(l ORDER BY l.id DESC) AS home
    FROM move_orders, unnest(locations) u(l)
    WHERE l.location_type = 0
    GROUP BY 1, 2
),
punctual AS (
    SELECT order_id
    FROM starts
    JOIN pickups USING (order_id)
    WHERE date_diff('second', shifting_ts, event_ts) < 1800
        AND 12742 * asin(
            sqrt(
                sin(radians(tap.lat - home.lat) / 2) ^ 2
                    + cos(radians(tap.lat)) * cos(radians(home.lat)) * sin(radians(tap.lng - home.lng) / 2) ^ 2
            )
        ) < 2
),
moves AS (
    SELECT
        *,
        CASE WHEN tier = 'Tier 1' THEN pickup_city_name WHEN pickup_city_name IS NOT NULL THEN 'Tier 2 (combined)' END
            AS own_city,
        CASE regexp_extract(lower(package_name), '^(nano|micro|1 rk|[1-5] bhk)')
            WHEN 'nano' THEN 'Nano/Micro'
            WHEN 'micro' THEN 'Nano/Micro'
            WHEN '1 rk' THEN '1BHK'
            WHEN '1 bhk' THEN '1BHK'
            WHEN '2 bhk' THEN '2BHK'
            WHEN '3 bhk' THEN '3BHK'
            WHEN '4 bhk' THEN '4+BHK'
            WHEN '5 bhk' THEN '4+BHK'
        END AS own_size,
        package_name ILIKE 'nano%' AS nano,
        order_status = 'completed' AS done
    FROM move_orders
    WHERE shifting_type = 'intra_city'
),
amounts(order_id, metric, dated, is_nano, amount) AS (
    SELECT order_id, 'aov', updated_ts, nano, coalesce(total_order_fare, 0)
    FROM moves
    WHERE done AND is_test_user = 0
    UNION ALL
    SELECT order_id, 'surge_pct', created_ts, is_nano_order = 1, if(booking_surge_multiplier != 1, 100, 0)
    FROM moves
    UNION ALL
    SELECT order_id, 'ota_pct', completed_ts, nano, if(order_id IN (FROM punctual), 100, 0)
    FROM moves
    WHERE done
    UNION ALL
    SELECT order_id, 'detractor_pct', completed_ts, nano, if(classification = 'Detractor', 100, 0)
    FROM moves
    WHERE done
    UNION ALL
    SELECT
        order_id,
        'nps',
        completed_ts,
        nano,
        CASE classification WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END
    FROM moves
    WHERE done AND classification IS NOT NULL
    UNION ALL
    SELECT order_id, 'tpo', completed_ts, coalesce(package_name ILIKE '%nano%', false), NULL
    FROM moves
    WHERE crn IS NOT NULL
),
cells AS (
    SELECT view, segment, city, if(view = 'grid', own_size, 'all') AS size, opens, metric, amount, crn
    FROM amounts
    JOIN moves USING (order_id)
    JOIN windows ON dated::DATE BETWEEN opens AND closes,
        unnest(['all', 'nn', 'nano']) s(segment),
        unnest([own_city, if(view = 'trend', 'Network', NULL)]) c(city)
    WHERE city IS NOT NULL AND size IS NOT NULL AND (segment = 'all' OR (segment = 'nano') = is_nano)
),
raised AS (
    SELECT DISTINCT 'tpo' AS metric, view, crn, ticket_number
    FROM support_tickets
    JOIN windows ON (created_at + INTERVAL 330 MINUTE)::DATE BETWEEN opens AND '2026-07-30'
    WHERE raised_by IS DISTINCT FROM 'Detractor'
),
measured AS (
    SELECT
        view,
        segment,
        city,
        size,
        opens,
        metric,
        coalesce(avg(amount), count(DISTINCT ticket_number) / count(DISTINCT crn)) AS v
    FROM cells
    LEFT JOIN raised USING (metric, view, crn)
    GROUP BY 1, 2, 3, 4, 5, 6
),
compared AS (
    SELECT
        view,
        segment,
        city,
        size,
        NULL::DATE AS week,
        metric,
        max(v) FILTER (opens = '2026-07-01') AS value,
        avg(v) FILTER (opens < '2026-07-01') AS baseline
    FROM measured
    WHERE view = 'grid'
    GROUP BY 1, 2, 3, 4, 5, 6
    UNION ALL
    SELECT *, avg(v) OVER (PARTITION BY segment, city, metric)
    FROM measured
    WHERE view = 'trend'
)
SELECT *, if(round(baseline, 9) != 0, (value - baseline) / abs(baseline), NULL) AS change
FROM compared
