-- Days to a viewer's first order, to a truck owner's first trip, and between repeat orders.
-- What activation_and_gaps returns with its defaults, stated for DuckDB.
WITH done AS (
    SELECT
        *,
        (created_at + INTERVAL 330 MINUTE)::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        if(frequency IN (1, 2, 3, 4), 'Business', 'Personal') AS customer_type
    FROM freight_orders
    LEFT JOIN accounts USING (customer_id)
    WHERE state = 3 AND customer_id IS NOT NULL AND is_internal IS NOT TRUE
),
viewers AS (
    SELECT customer_id, (min(event_timestamp) + INTERVAL 330 MINUTE)::DATE AS began
    FROM app_events
    JOIN accounts USING (customer_id)
    WHERE frequency IN (1, 2, 3, 4)
        AND NOT is_internal
        AND event_name = 'vehicles_loaded'
        AND list_has_any(try((variable_attr::JSON).vehicle_ids_seq::BIGINT[]), [-1, 1159])
    GROUP BY 1
),
hauls AS (
    SELECT DISTINCT a.registration_number AS plate, (o.created_at + INTERVAL 330 MINUTE)::DATE AS day
    FROM freight_orders o, unnest(assignments) u(a)
    WHERE state = 3 AND a.is_active
),
first_hauls AS (
    SELECT partner_id, min(day) AS ended
    FROM partners, unnest(vehicles) u(v)
    JOIN hauls ON plate = v.registration_number
    WHERE day >= onboarded_on
    GROUP BY 1
),
waits(measure, began, ended) AS (
    SELECT 'viewer', began, min(day) AS ended
    FROM viewers
    LEFT JOIN done USING (customer_id)
    GROUP BY customer_id, began
    HAVING ended IS NULL OR ended >= began
    UNION ALL
    SELECT 'owner', onboarded_on, ended
    FROM partners
    LEFT JOIN first_hauls USING (partner_id)
    WHERE business_line = 'freight' AND onboarded_on IS NOT NULL
    UNION ALL
    SELECT 'repeat', day, lead(day) OVER (PARTITION BY customer_id ORDER BY created_at) AS ended
    FROM done
    WHERE customer_type = 'Business'
    QUALIFY ended IS NOT NULL
)
SELECT
    measure,
    date_trunc('month', began)::DATE AS month,
    count(*) AS subjects,
    if(measure = 'repeat', NULL, count(*) FILTER (ended - began <= if(measure = 'viewer', 7, 30))) AS activated,
    median(ended - began) AS median_days
FROM waits
GROUP BY 1, 2
