SELECT policy_id, version_no, received_at_ms, policy_name, policy_type, len(rules)::INT AS n_rules,
       rule_id, rule_units, rule_minimum, rule_maximum, coalesce(array_to_string(policy_zones, ','), '') AS zone_ids
FROM {valid_versions}
WHERE valid_to_ms IS NULL
