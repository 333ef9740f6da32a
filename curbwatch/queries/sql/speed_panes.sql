SELECT policy_id, vehicle_id, start_ms, pane_no, first_ts_ms, last_ts_ms, n_updates, n_violating, closed_by,
       kept_arrival_no, kept_speed
FROM {panes}
WHERE policy_type = 'Speed'
