-- The rows that differ between the violations `before_state` and `after_state`.
SELECT *, 'withdrawn' AS change_type FROM before_state ANTI JOIN after_state USING (policy_id, first_arrival_no)
UNION ALL
SELECT *, 'added' FROM after_state ANTI JOIN before_state USING (policy_id, first_arrival_no)
UNION ALL
SELECT *, 'changed'
FROM (FROM after_state EXCEPT FROM before_state) SEMI JOIN before_state USING (policy_id, first_arrival_no)
