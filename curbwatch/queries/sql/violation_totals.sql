SELECT coalesce(policy_type, 'All') AS policy_type, coalesce(vehicle_class, 'All') AS vehicle_type,
       coalesce(utc_hour, -1) AS hour_of_day, count(*) AS n_violations, count(DISTINCT vehicle_id) AS n_offenders,
       sum(duration_ms)::BIGINT AS violation_ms
FROM (
    SELECT v.*, if(vehicle_type IN ('Car', 'Scooter', 'Bike'), vehicle_type, 'Other') AS vehicle_class,
           hour(epoch_ms(first_ts_ms))::INT AS utc_hour
    FROM {detect_violations} v JOIN vehicle_events ON arrival_no = first_arrival_no
)
GROUP BY CUBE (policy_type, vehicle_class, utc_hour)
HAVING count(*) > 0
