WITH RECURSIVE
    known AS {policies_in_force},
    listings AS (SELECT policy_id, unnest(policy_zones) AS zone_id FROM known),
    reach AS (
        SELECT policy_id, policy_id AS other FROM known
        UNION
        SELECT r.policy_id, b.policy_id
        FROM reach r JOIN listings a ON a.policy_id = r.other JOIN listings b USING (zone_id)
    )
SELECT r.policy_id, min(other) AS group_id, count(DISTINCT other) AS n_policies, count(DISTINCT zone_id) AS n_zones
FROM reach r LEFT JOIN listings l ON l.policy_id = r.other
GROUP BY ALL
