WITH per_vehicle AS (
    SELECT policy_id, vehicle_id, count(*) FILTER (kind = 'literal') AS literal,
           count(*) FILTER (kind = 'intended') AS intended, count(*) FILTER (kind = 'enforced') AS enforced
    FROM (
        SELECT policy_id, vehicle_id, 'literal' AS kind FROM {detect_violations_literal}
        UNION ALL SELECT policy_id, vehicle_id, 'intended' FROM {detect_violations}
        UNION ALL SELECT policy_id, vehicle_id, 'enforced' FROM {detect_violations_enforced}
    )
    GROUP BY ALL
)
SELECT policy_id, policy_type,
       coalesce(sum(literal), 0)::BIGINT AS n_literal, coalesce(sum(intended), 0)::BIGINT AS n_intended,
       coalesce(sum(enforced), 0)::BIGINT AS n_enforced,
       count(*) FILTER (literal > 0) AS vehicles_literal, count(*) FILTER (intended > 0) AS vehicles_intended,
       count(*) FILTER (enforced > 0) AS vehicles_enforced,
       count(*) FILTER (intended > 0 AND enforced = 0) AS vehicles_cleared
FROM {policies_in_force} LEFT JOIN per_vehicle USING (policy_id)
GROUP BY ALL
