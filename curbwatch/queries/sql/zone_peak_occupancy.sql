WITH
    parts AS (
        SELECT zone_id, event_date, greatest(first_ts_ms, epoch_ms(event_date)) AS from_ms,
               least(last_ts_ms, epoch_ms(event_date + 1)) AS until_ms
        FROM (
            SELECT *, unnest(generate_series(
                epoch_ms(first_ts_ms)::DATE, epoch_ms(last_ts_ms - 1)::DATE, INTERVAL 1 DAY
            ))::DATE AS event_date
            FROM {zone_visits}
            WHERE duration_ms > 0
        )
    ),
    levels AS (
        SELECT zone_id, event_date, at_ms, count(*) AS n_inside
        FROM (SELECT DISTINCT zone_id, event_date, from_ms AS at_ms FROM parts) JOIN parts USING (zone_id, event_date)
        WHERE from_ms <= at_ms AND at_ms < until_ms
        GROUP BY ALL
    )
SELECT zone_id, event_date, max(n_inside) AS peak_vehicles, first(at_ms ORDER BY n_inside DESC, at_ms) AS peak_at_ms,
       vehicle_ms
FROM levels
JOIN (SELECT zone_id, event_date, sum(until_ms - from_ms)::BIGINT AS vehicle_ms FROM parts GROUP BY ALL)
    USING (zone_id, event_date)
GROUP BY ALL
