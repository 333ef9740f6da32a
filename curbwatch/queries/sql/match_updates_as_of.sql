WITH
    events AS {ordered_events},
    overlaps_ever AS {version_hits},
    hits AS (SELECT arrival_no, policy_id FROM overlaps_ever WHERE is_seen),
    carried AS (
        SELECT e.arrival_no, h.policy_id
        FROM events e JOIN overlaps_ever h ON h.arrival_no = e.prev_arrival_no
        WHERE e.ts_ms - e.prev_ts_ms <= 172800000 AND (is_seen OR (is_later AND valid_from_ms <= e.ts_ms))
    )
SELECT policy_id, arrival_no, policy_type, vehicle_id, ts_ms, if(policy_type = 'Speed', speed, NULL) AS speed, matched,
       rule_id, rule_units,
       if(matched, rule_minimum, NULL) AS rule_minimum, if(matched, rule_maximum, NULL) AS rule_maximum, version_no
FROM (SELECT *, true AS matched FROM hits UNION ALL SELECT *, false FROM (FROM carried EXCEPT FROM hits))
JOIN events USING (arrival_no)
JOIN {valid_versions} USING (policy_id)
WHERE valid_from_ms <= ts_ms AND coalesce(ts_ms < valid_to_ms, true)
