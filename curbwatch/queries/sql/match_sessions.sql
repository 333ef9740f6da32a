SELECT policy_id, vehicle_id, start_ms, policy_type, max(last_ts_ms) AS last_ts_ms, max(end_ms) AS end_ms,
       sum(n_matches)::BIGINT AS n_matches, count(*) FILTER (closed_by = 'exit') AS n_exits
FROM {panes}
GROUP BY ALL
