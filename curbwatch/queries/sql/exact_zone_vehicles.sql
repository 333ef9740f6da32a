SELECT zone_id, epoch_ms(ts_ms)::DATE AS event_date, count(*) AS n_events, count(DISTINCT vehicle_id) AS n_vehicles
FROM {event_zones}
GROUP BY ALL
