SELECT arrival_no, vehicle_id, ts_ms, clock_ms, clock_ms - ts_ms AS behind_ms,
       CASE WHEN is_ahead THEN 'ahead' WHEN behind_ms >= 600000 THEN 'expired' WHEN behind_ms > 0 THEN 'disordered' END
           AS verdict
FROM (
    SELECT *, ts_ms - received_at_ms > 600000 AS is_ahead,
           max(ts_ms) FILTER (NOT is_ahead) OVER (
               ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock_ms
    FROM vehicle_events
    WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL
)
WHERE verdict IS NOT NULL
