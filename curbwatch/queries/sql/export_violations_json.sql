SELECT policy_type,
       json_object('policyId', policy_id, 'vehicleId', vehicle_id, 'start', start_ms, 'end', end_ms)::TEXT AS json_text
FROM {detect_violations}
