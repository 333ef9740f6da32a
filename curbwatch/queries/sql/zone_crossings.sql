SELECT from_zone_id, to_zone_id, count(*) AS n_crossings, count(DISTINCT vehicle_id) AS n_vehicles,
       count(*) FILTER (to_speeds) AS n_violating
FROM (SELECT *, unnest(to_zones) AS to_zone_id FROM (SELECT *, unnest(from_zones) AS from_zone_id FROM {judged_steps}))
WHERE NOT list_contains(to_zones, from_zone_id) AND NOT list_contains(from_zones, to_zone_id)
GROUP BY ALL
