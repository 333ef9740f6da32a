-- Each event with each valid version that shares a zone with it, whenever that version held.
SELECT DISTINCT arrival_no, policy_id, version_no, valid_from_ms,
       valid_from_ms <= ts_ms AND coalesce(ts_ms < valid_to_ms, true) AS is_seen, valid_from_ms > ts_ms AS is_later
FROM {event_zones} JOIN (SELECT *, unnest(policy_zones) AS zone_id FROM {valid_versions}) USING (zone_id)
