WITH updates AS {standard_updates on on_time_events}
SELECT policy_id, arrival_no, vehicle_id, first_ts_ms, ts_ms, ts_ms - first_ts_ms AS stayed_ms
FROM (
    SELECT *, min(ts_ms) OVER (PARTITION BY policy_id, vehicle_id, start_ms, pane_no) AS first_ts_ms
    FROM {updates_in_panes}
)
WHERE policy_type = 'Time' AND matched AND stayed_ms >= rule_maximum * {unit_size}
QUALIFY row_number() OVER (PARTITION BY policy_id, vehicle_id, start_ms, pane_no ORDER BY ts_ms, arrival_no) = 1
