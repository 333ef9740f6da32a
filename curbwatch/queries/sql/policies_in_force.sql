SELECT *, rules[1].rule_id AS rule_id, rules[1].units AS rule_units,
       rules[1].minimum AS rule_minimum, rules[1].maximum AS rule_maximum,
       list_sort(list_distinct(flatten(list_transform(rules, lambda rule: rule.zones)))) AS policy_zones
FROM policies
WHERE {policy_fault} IS NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY policy_id)
