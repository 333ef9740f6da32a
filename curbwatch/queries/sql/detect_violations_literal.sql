SELECT policy_id, first_arrival_no, policy_type, vehicle_id, start_ms, end_ms
FROM {panes}
WHERE policy_type = 'Speed' OR n_matches > 0
