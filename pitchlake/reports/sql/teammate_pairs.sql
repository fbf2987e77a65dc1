WITH starters AS (
    SELECT DISTINCT game_id, club_id, outcome, player_id
    FROM stage_game_lineups
    JOIN club_results USING (game_id, club_id)
    WHERE type = 'starter'
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS starts_together,
    count(*) FILTER (a.outcome = 'W') AS wins_together, count(DISTINCT club_id) AS clubs_together
FROM starters a
JOIN starters b USING (game_id, club_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING count(*) >= 5
