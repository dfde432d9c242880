WITH ranked AS (
    SELECT service_name, user_name, role_name,
        sum(attributed_cost_usd::DECIMAL(38, 4)) AS cost,
        sum(attributed_credits::DECIMAL(38, 6)) AS credits,
        sum(request_count) AS request_total,
        row_number() OVER (
            ORDER BY cost DESC, service_name NULLS LAST, user_name NULLS LAST, role_name NULLS LAST
        ) AS rank_no
    FROM ({{compute_cost_attribution}})
    GROUP BY service_name, user_name, role_name
    QUALIFY rank_no <= 50
)
SELECT rank_no, service_name, user_name, role_name,
    cost::DOUBLE AS total_cost_usd,
    credits::DOUBLE AS total_credits,
    request_total::BIGINT AS total_requests,
    (SELECT sum(cost) FROM ranked AS peer WHERE peer.role_name = ranked.role_name)::DOUBLE
        AS role_cost_usd
FROM ranked
