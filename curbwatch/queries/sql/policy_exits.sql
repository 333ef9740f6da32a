SELECT policy_id, arrival_no, policy_type, rule_id, u.vehicle_id, u.ts_ms, prev_ts_ms AS last_inside_ms,
       coalesce(list_count(zones), 0) = 0 AS no_position
FROM {match_updates} u JOIN {ordered_events} USING (arrival_no)
WHERE NOT matched
