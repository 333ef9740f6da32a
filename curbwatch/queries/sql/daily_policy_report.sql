SELECT policy_id, event_date, policy_type, n_matches, n_vehicles,
       coalesce(v.n_violations, 0) AS n_violations, coalesce(v.n_offenders, 0) AS n_offenders,
       coalesce(v.violation_ms, 0) AS violation_ms,
       (n_vehicles - coalesce(v.n_offenders, 0)) / n_vehicles AS compliant_share
FROM (
    SELECT policy_id, epoch_ms(ts_ms)::DATE AS event_date, policy_type,
           count(*) AS n_matches, count(DISTINCT vehicle_id) AS n_vehicles
    FROM {match_policies}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT policy_id, epoch_ms(first_ts_ms)::DATE AS event_date, count(*) AS n_violations,
           count(DISTINCT vehicle_id) AS n_offenders, sum(duration_ms)::BIGINT AS violation_ms
    FROM {detect_violations}
    GROUP BY ALL
) v USING (policy_id, event_date)
