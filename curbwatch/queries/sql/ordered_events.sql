SELECT *, row_number() OVER in_order AS event_no,
       lag(arrival_no) OVER in_order AS prev_arrival_no, lag(ts_ms) OVER in_order AS prev_ts_ms,
       lead(ts_ms) OVER in_order AS next_ts_ms
FROM vehicle_events
WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL
WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY ts_ms, arrival_no)
