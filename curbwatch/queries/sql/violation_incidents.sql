WITH
    violations AS {detect_violations},
    openings AS (
        SELECT DISTINCT vehicle_id, first_ts_ms AS opened_ms
        FROM violations own
        WHERE NOT EXISTS (
            FROM violations other
            WHERE other.vehicle_id = own.vehicle_id
              AND other.first_ts_ms < own.first_ts_ms AND other.last_ts_ms >= own.first_ts_ms
        )
    )
SELECT v.vehicle_id, opened_ms AS first_ts_ms, max(v.last_ts_ms) AS last_ts_ms,
       max(v.last_ts_ms) - opened_ms AS duration_ms,
       count(*) FILTER (policy_type = 'Speed') AS n_speed, count(*) FILTER (policy_type = 'Time') AS n_time,
       count(DISTINCT policy_id) AS n_policies
FROM violations v ASOF JOIN openings o ON o.vehicle_id = v.vehicle_id AND o.opened_ms <= v.first_ts_ms
GROUP BY v.vehicle_id, opened_ms
