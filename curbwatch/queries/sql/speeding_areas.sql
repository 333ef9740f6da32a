WITH RECURSIVE
    moves AS (
        SELECT list_min(list_intersect(from_zones, quarters)) AS from_id,
               list_min(list_intersect(to_zones, quarters)) AS to_id, from_speeds AND to_speeds AS is_fast
        FROM {judged_steps}, (SELECT list(zone_id) AS quarters FROM zone_directory WHERE zone_kind = 'quarter')
    ),
    links AS (
        SELECT least(from_id, to_id) AS a, greatest(from_id, to_id) AS b, count(*) FILTER (is_fast) AS n_fast
        FROM moves
        WHERE from_id != to_id
        GROUP BY ALL
        HAVING n_fast >= 2 AND 3 * n_fast >= count(*)
    ),
    borders AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
    reach AS (
        SELECT a AS zone_id, a AS other FROM borders
        UNION
        SELECT zone_id, b FROM reach JOIN borders ON a = other
    )
SELECT zone_id, min(other) AS area_id, count(DISTINCT other) AS n_zones, sum(n_fast)::BIGINT AS n_fast_moves
FROM reach LEFT JOIN links ON a = other
GROUP BY ALL
