SELECT policy_id,
       (row_number() OVER (PARTITION BY policy_id ORDER BY n_violations DESC, violation_ms DESC, vehicle_id))::INT
           AS place,
       vehicle_id, n_violations, violation_ms, latest_ts_ms
FROM (
    SELECT policy_id, vehicle_id, count(*) AS n_violations, sum(duration_ms)::BIGINT AS violation_ms,
           max(first_ts_ms) AS latest_ts_ms
    FROM {detect_violations}
    GROUP BY ALL
)
QUALIFY place <= 10
