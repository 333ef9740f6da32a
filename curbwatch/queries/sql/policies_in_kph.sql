SELECT * REPLACE (
    rule_minimum * if(rule_units = 'mph', {unit_size}, 1) AS rule_minimum,
    rule_maximum * if(rule_units = 'mph', {unit_size}, 1) AS rule_maximum
)
FROM {policies_in_force}
