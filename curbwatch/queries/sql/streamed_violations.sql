SELECT policy_id, first_arrival_no, policy_type, vehicle_id, start_ms, end_ms, first_ts_ms, last_ts_ms, duration_ms,
       closed_by
FROM {panes on on_time_events}
WHERE is_violation
