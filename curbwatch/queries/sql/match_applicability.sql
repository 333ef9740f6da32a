WITH flagged AS (
    SELECT policy_id, arrival_no, e.vehicle_id, e.ts_ms, supersedes,
           coalesce(list_count(p.matches.vehicle_types), 0) = 0
               OR coalesce(list_contains(p.matches.vehicle_types, vehicle_type), false) AS type_ok,
           coalesce(starts_at_ms <= e.ts_ms, true) AND coalesce(e.ts_ms < ends_at_ms, true) AS in_period
    FROM {match_policies} JOIN vehicle_events e USING (arrival_no) JOIN {policies_in_force} p USING (policy_id)
)
SELECT *, type_ok AND in_period AND NOT superseded AS applies
FROM (
    SELECT * EXCLUDE (supersedes), EXISTS (
        FROM flagged other
        WHERE other.arrival_no = own.arrival_no AND other.policy_id != own.policy_id
          AND other.type_ok AND other.in_period AND list_contains(other.supersedes, own.policy_id)
    ) AS superseded
    FROM flagged own
)
