-- Revenue less the cost of trips, with discounts and the part of revenue due to reweighing.
-- What gross_margin returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
links AS (
    SELECT DISTINCT ON (order_id) order_id, batch_id, status, created_at AS linked_at, batch_status, jobs
    FROM batch_links
    ORDER BY updated_at DESC, link_id DESC
),
billed AS (
    SELECT
        month,
        batch_id,
        external_id,
        coalesce(estimated_fare, 0) AS quote,
        coalesce(
            list_max(
                [f.total_fare FOR f IN fares IF f.is_current_fare AND f.fare_reason_code = 'WEIGHT_REVISION_CHANGE']
            ),
            estimated_fare,
            0
        ) AS fare,
        coalesce(list_sum([f.discount_amount_minor_units FOR f IN fares IF f.is_current_fare]), 0) AS off
    FROM booked
    LEFT JOIN links USING (order_id)
    WHERE state = 3
),
logged AS (
    SELECT cells[1] AS external_id, try_cast(cells[4] AS DOUBLE) AS paid
    FROM sheet_rows
    WHERE sheet = 'trip_log' AND regexp_full_match(cells[4], '-?\d+(\.\d+)?')
),
trips AS (
    SELECT min(month) AS month, max(paid) AS paid
    FROM billed
    LEFT JOIN logged USING (external_id)
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT
    month,
    count(*) AS orders,
    sum(fare) / 100 AS revenue,
    coalesce(spent, 0) AS cost,
    sum(off) / 100 AS discount,
    100 * (revenue - cost) / nullif(revenue, 0) AS margin_pct,
    100 * sum(fare - quote) / nullif(sum(fare), 0) AS revision_pct
FROM billed
LEFT JOIN (SELECT month, sum(paid) AS spent FROM trips GROUP BY month) USING (month)
GROUP BY month, spent
