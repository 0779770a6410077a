-- What shipments weigh in each city, and how often customers declare too little or too much.
-- What weight_profile returns with its defaults, stated for DuckDB.
WITH booked AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM freight_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
),
weighed AS (
    SELECT
        month,
        coalesce(pickup_city, 'Unknown') AS city,
        list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'CUSTOMER_DECLARED']) AS said,
        list_max([l.chargeable_weight FOR l IN loads IF l.entry_type = 'OPS_DECLARED' AND l.is_active]) AS found
    FROM booked
    LEFT JOIN routes USING (route_id)
    WHERE state = 3
)
SELECT
    month,
    city,
    count(*) AS orders,
    count(found - said) AS compared,
    count(*) FILTER (found > said) AS heavier,
    count(*) FILTER (found < said) AS lighter,
    avg(kg) AS mean_kg,
    avg(kg) FILTER (kg <= 2500) AS mean_regular_kg
FROM (SELECT *, coalesce(found, said) / 1000 AS kg FROM weighed)
WHERE kg IS NOT NULL
GROUP BY 1, 2
