WITH
    hits AS (SELECT arrival_no, policy_id FROM {match_applicability} WHERE applies),
    terms AS {policies_in_kph},
    updates AS (SELECT *, 0 AS scenario, 600000 AS gap_ms FROM {updates_of_hits})
FROM {violations_of_updates}
