SELECT zone_id, d.zone_id IS NOT NULL AS in_directory, zone_name, zone_kind,
       coalesce(n_speed_policies, 0) AS n_speed_policies, coalesce(n_time_policies, 0) AS n_time_policies,
       coalesce(n_events, 0) AS n_events, coalesce(n_vehicles, 0) AS n_vehicles, coalesce(n_uncovered, 0) AS n_uncovered
FROM zone_directory d
FULL JOIN (
    SELECT zone_id, count(*) FILTER (policy_type = 'Speed') AS n_speed_policies,
           count(*) FILTER (policy_type = 'Time') AS n_time_policies
    FROM (SELECT policy_type, unnest(policy_zones) AS zone_id FROM {policies_in_force})
    GROUP BY ALL
) USING (zone_id)
FULL JOIN (
    SELECT zone_id, count(*) AS n_events, count(DISTINCT vehicle_id) AS n_vehicles,
           count(*) FILTER (arrival_no NOT IN (SELECT arrival_no FROM {match_policies})) AS n_uncovered
    FROM {event_zones}
    GROUP BY ALL
) USING (zone_id)
