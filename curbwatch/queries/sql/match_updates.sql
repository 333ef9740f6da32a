WITH hits AS (SELECT arrival_no, policy_id FROM {match_policies}), terms AS {policies_in_force}
FROM {updates_of_hits}
