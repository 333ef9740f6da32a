-- Each two consecutive events of a vehicle within ten minutes, and whether each breaks a speed policy.
WITH judged AS (
    SELECT *, arrival_no IN (SELECT arrival_no FROM {match_policies} WHERE is_violating) AS speeds FROM {ordered_events}
)
SELECT later.vehicle_id, list_distinct(earlier.zones) AS from_zones, list_distinct(later.zones) AS to_zones,
       earlier.speeds AS from_speeds, later.speeds AS to_speeds
FROM judged later JOIN judged earlier ON earlier.arrival_no = later.prev_arrival_no
WHERE later.ts_ms - earlier.ts_ms <= 600000
