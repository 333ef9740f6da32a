-- Whether `speed` breaks `rule_maximum` or `rule_minimum` under a speed policy.
policy_type = 'Speed' AND coalesce(
    NOT isnan(speed) AND (speed >= rule_maximum OR (speed <= rule_minimum AND NOT isnan(rule_minimum))), false
)
