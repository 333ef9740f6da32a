WITH
    scenarios AS (SELECT unnest([50, 75, 100, 125, 150]) AS scenario),
    updates AS (
        SELECT * REPLACE (rule_maximum * (scenario / 100) AS rule_maximum), 600000 AS gap_ms
        FROM {match_updates}, scenarios
    )
SELECT policy_id, scenario AS limit_percent, policy_type, coalesce(n_violations, 0) AS n_violations,
       coalesce(n_offenders, 0) AS n_offenders, coalesce(violation_ms, 0) AS violation_ms
FROM (FROM {policies_in_force}, scenarios) LEFT JOIN {scenario_totals} USING (policy_id, policy_type, scenario)
