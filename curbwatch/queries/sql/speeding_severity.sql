WITH updates AS {standard_updates}
SELECT policy_id, first(arrival_no ORDER BY ts_ms, arrival_no) AS first_arrival_no, vehicle_id,
       min(ts_ms) AS first_ts_ms, max(ts_ms) - min(ts_ms) AS duration_ms,
       count(*) FILTER (is_violating AND speed >= rule_maximum) AS n_over,
       count(*) FILTER (is_violating) - n_over AS n_under,
       max(speed) FILTER (is_violating) AS top_speed, avg(speed) FILTER (is_violating) AS mean_speed,
       first(arrival_no ORDER BY speed DESC, ts_ms, arrival_no) FILTER (is_violating) AS top_arrival_no,
       if(n_over > 0, top_speed - max(rule_maximum), NULL) AS top_excess
FROM {updates_in_panes}
GROUP BY policy_id, vehicle_id, start_ms, pane_no
HAVING bool_or(is_violating)
