WITH updates AS (SELECT *, 0 AS scenario, 600000 AS gap_ms FROM {match_updates_as_of})
SELECT v.*, u.version_no
FROM {violations_of_updates} v JOIN updates u ON u.policy_id = v.policy_id AND u.arrival_no = v.first_arrival_no
