SELECT * EXCLUDE (policy_type)
FROM (
    SELECT version_no, policy_id, policy_type, revision, rule_maximum,
           coalesce(r.n_readings, 0) AS n_readings, coalesce(r.n_violating, 0) AS n_violating,
           violating_share, mean_speed,
           lag(violating_share) OVER in_order AS previous_share, lag(mean_speed) OVER in_order AS previous_mean_speed
    FROM {valid_versions}
    LEFT JOIN (
        SELECT version_no, count(*) AS n_readings, count(*) FILTER ({breaks_bounds}) AS n_violating,
               n_violating / n_readings AS violating_share, avg(speed) AS mean_speed
        FROM {match_updates_as_of}
        WHERE matched AND isfinite(speed)
        GROUP BY version_no
    ) r USING (version_no)
    WINDOW in_order AS (PARTITION BY policy_id ORDER BY revision)
)
WHERE policy_type = 'Speed'
