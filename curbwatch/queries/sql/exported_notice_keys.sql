SELECT policy_id, arrival_no, vehicle_id, notice_ts_ms FROM {vehicle_timeouts}
