SELECT max(received_at_ms) AS now_ms FROM vehicle_events
