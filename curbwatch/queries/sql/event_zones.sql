SELECT arrival_no, vehicle_id, vehicle_type, ts_ms, speed, unnest(list_distinct(zones)) AS zone_id
FROM vehicle_events
WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL
