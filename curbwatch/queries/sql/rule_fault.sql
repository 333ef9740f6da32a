-- Why the struct `rule` is invalid, or null.
CASE
    WHEN rule.policy_type = 'Speed' THEN if(rule.units IN ('mph', 'kph'), NULL, 'bad_units')
    WHEN rule.policy_type = 'Time' AND rule.units IN ('seconds', 'minutes', 'hours')
        THEN if(rule.maximum IS NULL, 'no_maximum', NULL)
    WHEN rule.policy_type = 'Time' THEN 'bad_units'
    ELSE 'unknown_type'
END
