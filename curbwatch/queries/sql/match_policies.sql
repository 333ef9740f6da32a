SELECT policy_id, arrival_no, policy_type, event_id, vehicle_id, ts_ms, speed,
       rule_id, rule_units, rule_minimum, rule_maximum, {breaks_bounds} AS is_violating
FROM (
    SELECT DISTINCT arrival_no, policy_id
    FROM {event_zones} JOIN (SELECT policy_id, unnest(policy_zones) AS zone_id FROM {policies_in_force}) USING (zone_id)
)
JOIN vehicle_events USING (arrival_no)
JOIN {policies_in_force} USING (policy_id)
