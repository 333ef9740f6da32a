SELECT policy_id, first_arrival_no, sha256(policy_id || ':' || first_arrival_no) AS ticket,
       vehicle_id, first_ts_ms, duration_ms,
       count(*) OVER (PARTITION BY policy_id) AS n_violations, n_violations / least(n_violations, 20) AS weight
FROM {detect_violations}
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY ticket, first_arrival_no) <= 20
