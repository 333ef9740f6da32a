SELECT version_no, policy_id, revision, valid_from_ms, valid_to_ms, policy_type, rule_units, rule_minimum, rule_maximum
FROM {valid_versions}
