WITH present AS {feed_clock}
SELECT version_no, arrival_no, matched, policy_id, event_id, vehicle_id, ts_ms, notice_ts_ms
FROM {catches_and_releases on on_time_events}
