FROM vehicle_events WHERE abs(ts_ms - received_at_ms) <= 600000
