SELECT *, 0 AS scenario, 600000 AS gap_ms FROM {match_updates}
