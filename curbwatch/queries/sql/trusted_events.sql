FROM vehicle_events WHERE ts_ms - received_at_ms <= 600000
