WITH dated AS (SELECT policy_id, vehicle_id, epoch_ms(first_ts_ms)::DATE AS day FROM {detect_violations})
SELECT policy_id, event_date, count(*) AS n_violations, count(DISTINCT vehicle_id) AS n_offenders
FROM (SELECT DISTINCT policy_id, day AS event_date FROM dated) JOIN dated USING (policy_id)
WHERE day BETWEEN event_date - 6 AND event_date
GROUP BY ALL
