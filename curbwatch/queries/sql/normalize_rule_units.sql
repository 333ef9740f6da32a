SELECT policy_id, rule_no, rule_id, rule_units AS units, if(policy_type = 'Speed', 'kph', 'ms') AS base_units,
       rule_minimum AS base_minimum, rule_maximum AS base_maximum
FROM {rules_in_force}
