SELECT vehicle_id, arrival_no, event_id, vehicle_type,
       coalesce(array_to_string(list_sort(list_distinct(zones)), ','), '') AS zone_ids,
       speed, ts_ms, now_ms - ts_ms AS silent_ms
FROM vehicle_events, {feed_clock}
WHERE vehicle_id IS NOT NULL AND ts_ms <= now_ms
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts_ms DESC, arrival_no DESC) = 1 AND silent_ms <= 172800000
