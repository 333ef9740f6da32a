-- The matches and exits that follow from `hits` (arrival_no, policy_id) under the policies in `terms`.
WITH
    events AS {ordered_events},
    carried AS (
        SELECT e.arrival_no, h.policy_id
        FROM events e JOIN hits h ON h.arrival_no = e.prev_arrival_no
        WHERE e.ts_ms - e.prev_ts_ms <= 172800000
    )
SELECT policy_id, arrival_no, policy_type, vehicle_id, ts_ms, if(policy_type = 'Speed', speed, NULL) AS speed, matched,
       rule_id, rule_units,
       if(matched, rule_minimum, NULL) AS rule_minimum, if(matched, rule_maximum, NULL) AS rule_maximum
FROM (SELECT *, true AS matched FROM hits UNION ALL SELECT *, false FROM (FROM carried EXCEPT FROM hits))
JOIN events USING (arrival_no)
JOIN terms USING (policy_id)
