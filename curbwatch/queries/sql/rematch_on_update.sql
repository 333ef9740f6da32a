SELECT version_no, vehicle_id, policy_id, arrival_no, event_id, ts_ms, true AS matched, valid_from_ms AS notice_ts_ms
FROM {version_hits} JOIN {ordered_events} USING (arrival_no)
WHERE is_later AND valid_from_ms - ts_ms <= 172800000 AND coalesce(next_ts_ms >= valid_from_ms, true)
