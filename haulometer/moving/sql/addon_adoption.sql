-- How many bookings include add-ons, overall and in six families.
-- What addon_adoption returns with its defaults, stated for DuckDB.
SELECT
    date_trunc('month', created_ts)::DATE AS month,
    count(*) AS orders,
    round(avg(if(len(add_ons) > 0, 100, 0)) + 1e-9, 2) AS any_pct,
    round(avg(if(regexp_matches(add_ons, '(single|multi)-layer packing', 'i'), 100, 0)) + 1e-9, 2) AS packing_pct,
    round(avg(if(regexp_matches(add_ons, 'ac (un)?installation', 'i'), 100, 0)) + 1e-9, 2) AS ac_pct,
    round(
        avg(if(regexp_matches(add_ons, 'professional carpenter|dismant(el)?ling and reassembly', 'i'), 100, 0)) + 1e-9,
        2
    ) AS carpentry_pct,
    round(avg(if(regexp_matches(add_ons, 'rope pull', 'i'), 100, 0)) + 1e-9, 2) AS rope_pct,
    round(avg(if(regexp_matches(add_ons, 'bigger vehicle', 'i'), 100, 0)) + 1e-9, 2) AS vehicle_pct,
    round(avg(if(regexp_matches(add_ons, 'extra labour', 'i'), 100, 0)) + 1e-9, 2) AS labour_pct
FROM move_orders
WHERE shifting_type = 'intra_city'
GROUP BY 1
