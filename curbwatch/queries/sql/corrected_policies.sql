SELECT entry_no, policy_id, policy_type, rules FROM policies ANTI JOIN {valid_versions} USING (policy_id)
UNION ALL
SELECT version_no, policy_id, policy_type, rules FROM {valid_versions} WHERE valid_to_ms IS NULL
