SELECT policy_id, first_arrival_no, vehicle_id, start_ms, end_ms, first_ts_ms, last_ts_ms, duration_ms, minimum_ms
FROM {panes}
WHERE policy_type = 'Time' AND closed_by = 'exit' AND n_matches > 0
  AND duration_ms <= minimum_ms AND NOT isnan(minimum_ms)
