SELECT zone_id, if(vehicle_type IN ('Car', 'Scooter', 'Bike'), vehicle_type, 'Other') AS vehicle_type,
       count(*) AS n_readings, avg(speed) AS mean_speed,
       list_sort(list(speed))[(50 * count(*) + 99) // 100] AS p50_speed,
       list_sort(list(speed))[(85 * count(*) + 99) // 100] AS p85_speed, max(speed) AS top_speed
FROM {event_zones}
WHERE isfinite(speed) AND speed > 0
GROUP BY 1, 2
