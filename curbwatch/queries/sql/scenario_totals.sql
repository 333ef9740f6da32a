-- The sessions and violations of `updates` per policy and scenario.
SELECT policy_id, scenario, policy_type, count(*) FILTER (pane_no = 1) AS n_sessions,
       count(*) FILTER (is_violation) AS n_violations, count(DISTINCT vehicle_id) FILTER (is_violation) AS n_offenders,
       coalesce(sum(duration_ms) FILTER (is_violation), 0)::BIGINT AS violation_ms
FROM {panes_of_updates}
GROUP BY ALL
