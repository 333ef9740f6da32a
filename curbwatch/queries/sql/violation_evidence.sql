WITH
    events AS {ordered_events},
    spans AS (
        SELECT policy_id, first_arrival_no, p.vehicle_id, event_no AS first_no, event_no + n_updates - 1 AS last_no
        FROM {panes} p JOIN events ON arrival_no = first_arrival_no
        WHERE is_violation
    )
SELECT policy_id, first_arrival_no, arrival_no, e.event_id, e.vehicle_id, e.ts_ms, e.speed,
       CASE WHEN event_no < first_no THEN 'before' WHEN event_no > last_no THEN 'after' ELSE 'during' END AS phase,
       m.policy_type IS NOT NULL AS in_zone
FROM (SELECT *, unnest(generate_series(first_no - 3, last_no + 3)) AS event_no FROM spans)
JOIN events e USING (vehicle_id, event_no)
LEFT JOIN {match_policies} m USING (policy_id, arrival_no)
