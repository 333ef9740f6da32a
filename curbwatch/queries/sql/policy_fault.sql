-- Why a policy row is invalid, or null.
CASE
    WHEN policy_id IS NULL THEN 'no_id'
    WHEN coalesce(len(rules), 0) = 0 THEN 'no_rules'
    WHEN len(list_filter(rules, lambda rule: {rule_fault} IS NOT NULL)) > 0 THEN 'invalid_rule'
    WHEN len(list_filter(rules, lambda rule: rule.policy_type IS DISTINCT FROM policy_type)) > 0 THEN 'type_mismatch'
END
