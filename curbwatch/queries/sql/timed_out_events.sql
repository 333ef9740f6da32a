-- The events that are followed by over two days of silence before the one-row table `present`.
SELECT *, ts_ms + 172800000 AS notice_ts_ms
FROM vehicle_events, present
WHERE vehicle_id IS NOT NULL AND ts_ms <= now_ms
QUALIFY coalesce(lead(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, arrival_no), now_ms) > notice_ts_ms
