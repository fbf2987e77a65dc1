WITH RECURSIVE source AS (
    SELECT player_id AS source_id
    FROM stage_appearances
    GROUP BY player_id
    ORDER BY count(*) DESC, player_id
    LIMIT 1
),
-- Each step holds everybody within that many links, for as long as there are newcomers.
reach (degrees, player_id, known_before) AS (
    SELECT 0::BIGINT, source_id, 0::BIGINT FROM source
    UNION ALL
    SELECT DISTINCT degrees + 1, player_id, known
    FROM (
        SELECT DISTINCT degrees, known, game_id, player_club_id
        FROM (SELECT *, count(*) OVER () AS known FROM reach)
        JOIN stage_appearances USING (player_id)
        WHERE known > known_before
    )
    JOIN stage_appearances USING (game_id, player_club_id)
)
SELECT player_id, (SELECT source_id FROM source) AS source_id, min(degrees) AS degrees
FROM (SELECT DISTINCT player_id FROM stage_appearances)
LEFT JOIN reach USING (player_id)
GROUP BY player_id
