-- Each row of `updates` with its session's start and its pane's number, for the gap `gap_ms` on the row.
SELECT *, 1 + count(*) FILTER (is_closer) OVER (
    PARTITION BY scenario, policy_id, policy_type, vehicle_id, start_ms ORDER BY ts_ms, arrival_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS pane_no
FROM (
    SELECT *, max(ts_ms) FILTER (is_start) OVER (
        PARTITION BY scenario, policy_id, policy_type, vehicle_id ORDER BY ts_ms, arrival_no
    ) AS start_ms
    FROM (
        SELECT *, {breaks_bounds} AS is_violating,
               NOT matched OR (policy_type = 'Speed' AND NOT is_violating) AS is_closer,
               coalesce(ts_ms - lag(ts_ms) OVER (
                   PARTITION BY scenario, policy_id, policy_type, vehicle_id ORDER BY ts_ms, arrival_no
               ) > gap_ms, true) AS is_start
        FROM updates
    )
)
