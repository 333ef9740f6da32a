WITH updates AS (SELECT *, scenario * 60000 AS gap_ms FROM {match_updates}, (SELECT unnest([2, 5, 10, 30]) AS scenario))
SELECT * RENAME (scenario AS gap_minutes) FROM {scenario_totals}
