WITH
    matches AS (SELECT policy_id, policy_type, arrival_no, vehicle_id, ts_ms, speed FROM {match_policies}),
    bounds AS (
        SELECT policy_id, rule_no, rule.rule_id, rule.minimum AS rule_minimum, rule.maximum AS rule_maximum
        FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1)::INT AS rule_no FROM {policies_in_force})
    ),
    broken AS (
        SELECT policy_id, arrival_no, rule_no AS violated_rule_no, rule_id AS violated_rule_id
        FROM matches JOIN bounds USING (policy_id)
        WHERE {breaks_bounds}
        QUALIFY rule_no = min(rule_no) OVER (PARTITION BY policy_id, arrival_no)
    )
SELECT policy_id, arrival_no, vehicle_id, ts_ms, violated_rule_no, violated_rule_id
FROM matches LEFT JOIN broken USING (policy_id, arrival_no)
