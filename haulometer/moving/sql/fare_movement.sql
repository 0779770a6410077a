-- Surge and later fare changes by booking time; order value and coupons by settlement time.
-- What fare_movement returns with its defaults, stated for DuckDB.
WITH moves AS (
    SELECT *, date_trunc('month', created_ts)::DATE AS booked_in, date_trunc('month', updated_ts)::DATE AS updated_in
    FROM move_orders
    WHERE shifting_type = 'intra_city'
),
dated AS (
    SELECT *, month = booked_in AS booked, month = updated_in AND order_status = 'completed' AS paid
    FROM moves, unnest(list_distinct([booked_in, updated_in])) m(month)
)
SELECT
    month,
    count(*) FILTER (booked) AS orders,
    round(avg(if(booking_surge_multiplier != 1, 100, 0)) FILTER (booked) + 1e-9, 2) AS surge_pct,
    round(avg(if(booking_surge_multiplier > 1, 100, 0)) FILTER (booked) + 1e-9, 2) AS surge_up_pct,
    round(avg(if(booking_surge_multiplier < 1, 100, 0)) FILTER (booked) + 1e-9, 2) AS surge_down_pct,
    round(
        100 * count(*) FILTER (booked AND fare_delta > 0) / nullif(count(shifting_started_ts) FILTER (booked), 0)
            + 1e-9,
        2
    ) AS increased_pct,
    round(
        100 * count(*) FILTER (booked AND fare_delta < 0) / nullif(count(shifting_started_ts) FILTER (booked), 0)
            + 1e-9,
        2
    ) AS decreased_pct,
    round(
        100 * count(*) FILTER (booked AND fare_delta != 0) / nullif(count(shifting_started_ts) FILTER (booked), 0)
            + 1e-9,
        2
    ) AS changed_pct,
    round(median(fare_delta::DOUBLE) FILTER (booked AND fare_delta > 0) + 1e-9) AS median_increase,
    round(median(-fare_delta::DOUBLE) FILTER (booked AND fare_delta < 0) + 1e-9) AS median_decrease,
    round(avg(if(fare_delta != 0, 100, 0)) FILTER (booked AND is_edited_post_start = 1) + 1e-9, 2)
        AS edited_changed_pct,
    round(
        avg(coalesce(total_order_fare, 0)) FILTER (paid AND is_test_user = 0 AND package_name NOT ILIKE 'nano%') + 1e-9
    ) AS aov,
    round(
        avg(if(len(discount_coupon) > 0, 100, 0))
            FILTER (paid AND NOT regexp_full_match(package_name, 'Nano Shifting( Medium| Large)?')) + 1e-9,
        2
    ) AS coupon_pct
FROM dated
GROUP BY month
