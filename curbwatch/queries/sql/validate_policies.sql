SELECT entry_no, policy_id, reason IS NULL AS is_valid, reason,
       is_valid AND entry_no = max(entry_no) OVER (PARTITION BY policy_id, is_valid) AS in_force
FROM (SELECT *, {policy_fault} AS reason FROM policies)
