SELECT policy_id, ts_ms - ((ts_ms % 900000) + 900000) % 900000 AS window_start_ms,
       count(*) AS n_matches, count(DISTINCT vehicle_id) AS n_vehicles,
       count(*) FILTER (is_violating) AS n_violating, count(DISTINCT vehicle_id) FILTER (is_violating) AS n_offenders
FROM {match_policies on on_time_events}
GROUP BY ALL
