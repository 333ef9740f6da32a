SELECT *, rules[1].rule_id AS rule_id, rules[1].units AS rule_units,
       rules[1].minimum AS rule_minimum, rules[1].maximum AS rule_maximum,
       list_sort(list_distinct(flatten(list_transform(rules, lambda rule: rule.zones)))) AS policy_zones,
       (row_number() OVER in_order)::INT AS revision,
       received_at_ms AS valid_from_ms, lead(received_at_ms) OVER in_order AS valid_to_ms
FROM (SELECT DISTINCT ON (version_no) * FROM policy_versions)
WHERE {policy_fault} IS NULL
WINDOW in_order AS (PARTITION BY policy_id ORDER BY received_at_ms, version_no)
