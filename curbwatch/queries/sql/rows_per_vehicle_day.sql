SELECT epoch_ms(received_at_ms)::DATE AS received_date, vehicle_id,
       sum(count(*)) OVER (PARTITION BY received_date) AS day_rows, count(*) AS n_rows
FROM vehicle_events
WHERE vehicle_id IS NOT NULL
GROUP BY received_date, vehicle_id
