SELECT policy_type, policy_id AS policyId, ts_ms AS eventTimestamp, matched FROM {match_updates}
