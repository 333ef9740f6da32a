SELECT version_no, policy_id, arrival_no, event_id, vehicle_id, ts_ms, matched, notice_ts_ms FROM {rematch_on_update}
UNION
SELECT v.version_no, policy_id, arrival_no, event_id, vehicle_id, ts_ms, false, notice_ts_ms
FROM {timed_out_events} JOIN {version_hits} h USING (arrival_no) JOIN {valid_versions} v USING (policy_id)
WHERE (is_seen OR (is_later AND h.valid_from_ms <= notice_ts_ms))
  AND v.valid_from_ms <= notice_ts_ms AND coalesce(notice_ts_ms < v.valid_to_ms, true)
