WITH
    sightings AS (
        SELECT *, count(*) FILTER (ts_ms - prev_ts_ms > 600000) OVER (PARTITION BY vehicle_id ORDER BY event_no) AS trip
        FROM {ordered_events}
    ),
    runs AS (
        SELECT *, event_no - row_number() OVER (PARTITION BY vehicle_id, zone_id ORDER BY event_no) AS run
        FROM (SELECT *, unnest(list_distinct(zones)) AS zone_id FROM sightings)
    ),
    visits AS (
        SELECT zone_id, arg_min(arrival_no, event_no) AS first_arrival_no, vehicle_id, min(ts_ms) AS first_ts_ms,
               max(ts_ms) AS inside_ms, last(next_ts_ms ORDER BY event_no) AS outside_ms, count(*) AS n_events,
               coalesce(outside_ms - inside_ms <= 600000, false) AS exited
        FROM runs
        GROUP BY vehicle_id, zone_id, trip, run
    )
SELECT zone_id, first_arrival_no, vehicle_id, first_ts_ms, if(exited, outside_ms, inside_ms) AS last_ts_ms,
       last_ts_ms - first_ts_ms AS duration_ms, n_events, exited
FROM visits
