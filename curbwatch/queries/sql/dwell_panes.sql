SELECT policy_id, vehicle_id, start_ms, pane_no, first_ts_ms, last_ts_ms, duration_ms, n_matches,
       closed_by = 'exit' AS exited, limit_ms, duration_ms - limit_ms AS excess_ms
FROM {panes}
WHERE policy_type = 'Time'
