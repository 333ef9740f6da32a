SELECT policy_id, hour(epoch_ms(first_ts_ms)) AS hour_of_day, list(duration_ms) AS durations_ms
FROM {dwell_panes}
WHERE n_matches > 0
GROUP BY ALL
