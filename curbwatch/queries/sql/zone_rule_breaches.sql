SELECT b.*, m.is_violating AS already_flagged
FROM (
    SELECT DISTINCT policy_id, arrival_no, rule_no, vehicle_id, ts_ms, speed,
           if(speed >= rule_maximum, 'over', 'under') AS breach,
           if(speed >= rule_maximum, rule_maximum, rule_minimum) AS bound_kph
    FROM {event_zones} JOIN (SELECT *, unnest(zones) AS zone_id FROM {rules_in_force}) USING (zone_id)
    WHERE {breaks_bounds}
) b
JOIN {match_policies} m USING (policy_id, arrival_no)
