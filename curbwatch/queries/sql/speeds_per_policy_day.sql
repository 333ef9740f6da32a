SELECT policy_id, epoch_ms(ts_ms)::DATE AS event_date, list(speed) AS speeds
FROM {match_policies}
WHERE policy_type = 'Speed' AND isfinite(speed) AND speed > 0
GROUP BY ALL
