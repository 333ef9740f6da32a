WITH RECURSIVE
    known AS {policies_in_force},
    links AS (SELECT policy_id, unnest(list_distinct(supersedes)) AS superseded_id FROM known),
    walks AS (
        SELECT *, 1 AS hops FROM links
        UNION
        SELECT w.policy_id, l.superseded_id, w.hops + 1
        FROM walks w JOIN links l ON l.policy_id = w.superseded_id
        WHERE w.hops < (SELECT count(*) FROM links)
    ),
    paths AS (SELECT policy_id, superseded_id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT p.*, p.superseded_id IN (SELECT policy_id FROM known) AS is_known, back.hops IS NOT NULL AS in_loop
FROM paths p LEFT JOIN paths back ON back.policy_id = p.superseded_id AND back.superseded_id = p.policy_id
