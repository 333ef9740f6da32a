-- One row per pane of `updates`, whose rows are judged apart for each `scenario`.
SELECT *, last_ts_ms + gap_ms AS end_ms, last_ts_ms - first_ts_ms AS duration_ms,
       if(policy_type = 'Speed', n_violating > 0, coalesce(duration_ms >= limit_ms, false)) AS is_violation
FROM (
    SELECT scenario, policy_id, policy_type, vehicle_id, start_ms, pane_no, gap_ms,
           first(arrival_no ORDER BY ts_ms, arrival_no) AS first_arrival_no,
           first(rule_maximum * {unit_size} ORDER BY ts_ms, arrival_no) AS limit_ms,
           first(rule_minimum * {unit_size} ORDER BY ts_ms, arrival_no) AS minimum_ms,
           first(arrival_no ORDER BY ts_ms, arrival_no DESC) AS kept_arrival_no,
           first(speed ORDER BY ts_ms, arrival_no DESC) AS kept_speed,
           min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
           count(*) AS n_updates, count(*) FILTER (matched) AS n_matches, count(*) FILTER (is_violating) AS n_violating,
           if(NOT bool_and(matched), 'exit', if(bool_or(is_closer), 'compliant', 'gap')) AS closed_by
    FROM {updates_in_panes}
    GROUP BY ALL
)
