SELECT vehicle_id, arrival_no, event_id, vehicle_type, speed, ts_ms, coalesce(policy_ids, '') AS policy_ids
FROM {trusted_events}
LEFT JOIN (
    SELECT arrival_no, string_agg(policy_id, ',' ORDER BY policy_id) AS policy_ids FROM {match_policies} GROUP BY ALL
) USING (arrival_no)
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts_ms DESC, arrival_no DESC) = 1
    AND {feed_clock} - ts_ms <= 172800000
