WITH judged AS (
    SELECT policy_id, arrival_no, e.vehicle_id, {breaks_bounds} AS breaks
    FROM {match_applicability} JOIN vehicle_events e USING (arrival_no) JOIN {policies_in_kph} USING (policy_id)
    WHERE applies AND policy_type = 'Speed'
)
SELECT a.policy_id AS policy_a, b.policy_id AS policy_b, count(*) AS n_shared,
       count(*) FILTER (a.breaks AND NOT b.breaks) AS n_only_a, count(*) FILTER (b.breaks AND NOT a.breaks) AS n_only_b,
       count(DISTINCT a.vehicle_id) FILTER (a.breaks != b.breaks) AS n_vehicles
FROM judged a JOIN judged b ON a.arrival_no = b.arrival_no AND a.policy_id < b.policy_id
GROUP BY ALL
HAVING n_vehicles > 0
