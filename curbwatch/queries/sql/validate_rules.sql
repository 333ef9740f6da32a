SELECT entry_no, rule_no, policy_id, rule.rule_id, rule.policy_type AS rule_type, reason IS NULL AS is_valid, reason
FROM (
    SELECT *, {rule_fault} AS reason
    FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1)::INT AS rule_no FROM policies)
)
