SELECT coalesce(vehicle_id, '') AS vehicle_id, count(*) AS n_rows,
       count(event_id) - count(DISTINCT event_id) AS n_resends,
       count(*) FILTER (ts_ms IS NULL) AS n_no_time,
       count(*) FILTER (received_at_ms - ts_ms > 600000) AS n_late,
       count(*) FILTER (ts_ms - received_at_ms > 600000) AS n_ahead,
       count(*) FILTER (speed IS NULL OR NOT isfinite(speed) OR speed < 0) AS n_bad_speed,
       count(*) FILTER (vehicle_type IS NULL OR vehicle_type NOT IN ('Car', 'Scooter', 'Bike')) AS n_bad_type,
       count(*) FILTER (coalesce(list_count(zones), 0) = 0) AS n_no_zone,
       count(*) FILTER (NOT list_has_all(known, zones)) AS n_unknown_zone
FROM vehicle_events, (SELECT coalesce(list(zone_id), []) AS known FROM zone_directory)
GROUP BY 1
