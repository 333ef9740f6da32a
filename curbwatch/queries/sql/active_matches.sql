WITH
    matches AS {match_policies},
    run_starts AS (
        SELECT m.policy_id, e.vehicle_id, e.ts_ms AS since_ms
        FROM matches m
        JOIN {ordered_events} e USING (arrival_no)
        LEFT JOIN matches earlier ON earlier.arrival_no = e.prev_arrival_no AND earlier.policy_id = m.policy_id
        WHERE earlier.policy_id IS NULL OR e.ts_ms - e.prev_ts_ms > 172800000
    )
SELECT vehicle_id, policy_id, policy_type, arrival_no, ts_ms, is_violating, max(since_ms) AS since_ms
FROM matches JOIN run_starts USING (policy_id, vehicle_id)
WHERE arrival_no IN (SELECT arrival_no FROM {latest_events}) AND since_ms <= ts_ms
GROUP BY ALL
