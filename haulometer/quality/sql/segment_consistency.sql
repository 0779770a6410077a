-- Whether each week's completed moves add up across segments and cities.
-- What segment_consistency returns with its defaults, stated for DuckDB.
WITH counts AS (
    SELECT
        date_trunc('week', completed_ts)::DATE AS week,
        city,
        count(*) AS all_orders,
        count(*) FILTER (package_name NOT ILIKE 'nano%') AS nn_orders,
        count(*) FILTER (package_name ILIKE 'nano%') AS nano_orders,
        all_orders - nn_orders - nano_orders AS segment_gap,
        if(city = 'Network', all_orders - count(pickup_city_name), NULL) AS city_gap
    FROM move_orders,
        unnest(
            [
                'Network',
                CASE
                    WHEN tier = 'Tier 1' THEN pickup_city_name
                    WHEN pickup_city_name IS NOT NULL THEN 'Tier 2 (combined)'
                END
            ]
        ) c(city)
    WHERE order_status = 'completed' AND shifting_type = 'intra_city' AND completed_ts IS NOT NULL AND city IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, segment_gap = 0 AND (city_gap IS NULL OR city_gap >= 0) AS ok
FROM counts
