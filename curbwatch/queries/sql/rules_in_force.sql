SELECT policy_id, policy_type, rule_no, rule.rule_id, rule.zones, rule.units AS rule_units,
       rule.minimum * {unit_size} AS rule_minimum, rule.maximum * {unit_size} AS rule_maximum
FROM (
    SELECT policy_id, policy_type, unnest(rules) AS rule, generate_subscripts(rules, 1)::INT AS rule_no
    FROM {policies_in_force}
)
