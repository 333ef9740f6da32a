SELECT policy_id, vehicle_id, min(first_ts_ms) FILTER (n_recent >= 3) AS flagged_at_ms, max(n_recent) AS peak_count,
       first(first_ts_ms ORDER BY n_recent DESC, first_ts_ms) AS peak_at_ms, count(*) AS n_violations
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY policy_id, vehicle_id ORDER BY first_ts_ms RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW
    ) AS n_recent
    FROM {detect_violations}
)
GROUP BY ALL
HAVING peak_count >= 3
