-- How often vendors withdraw from and top up their wallets, by how much, and how often it fails.
-- What wallet_activity returns with its defaults, stated for DuckDB.
WITH money_out AS (
    SELECT
        date_trunc('month', w.created_at)::DATE AS month,
        round(avg(if(w.status = 'Failure', 100, 0)) + 1e-9, 2) AS withdrawal_failure_pct,
        round(count(*) / count(DISTINCT partner_id) + 1e-9, 2) AS withdrawal_per_vendor,
        median(w.amount::DOUBLE) AS withdrawal_p50_amount
    FROM partners, unnest(withdrawals) u(w)
    WHERE is_listed
        AND w.created_at IS NOT NULL
        AND partner_id IN (
            SELECT partner_id
            FROM partners, unnest(configs) u(c)
            WHERE len([s FOR s IN c.service_types IF s IN ('Labour', 'Helper')]) = 0
                AND len([p FOR p IN c.excluded_package_ids IF p BETWEEN 34 AND 36]) = 0
        )
    GROUP BY 1
),
money_in AS (
    SELECT
        date_trunc('month', r.created_at)::DATE AS month,
        round(avg(if(r.status = 2, 100, 0)) + 1e-9, 2) AS recharge_failure_pct,
        round(count(*) / count(DISTINCT partner_id) + 1e-9, 2) AS recharge_per_vendor,
        median(r.amount::DOUBLE) AS recharge_p50_amount
    FROM partners, unnest(payment_links) u(r)
    WHERE r.flow = 'VendorWalletRecharge' AND r.created_at IS NOT NULL
    GROUP BY 1
)
SELECT *
FROM money_out
FULL JOIN money_in USING (month)
