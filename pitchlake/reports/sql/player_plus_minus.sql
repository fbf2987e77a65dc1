WITH timed AS (SELECT * FROM stage_game_events WHERE event_minute IS NOT NULL),
starters AS (
    SELECT DISTINCT game_id, club_id, player_id, 0 AS came_on
    FROM stage_game_lineups
    WHERE type = 'starter' AND game_id IN (SELECT game_id FROM timed)
),
substitutes AS (
    SELECT game_id, club_id, player_in_id AS player_id, min(event_minute) AS came_on
    FROM timed
    WHERE event_type = 'substitution' AND player_in_id <> -1
    GROUP BY ALL
),
exits AS (
    SELECT game_id, club_id, player_id, min(event_minute) AS went_off
    FROM timed
    WHERE event_type IN ('substitution', 'red')
    GROUP BY ALL
),
stints AS (
    SELECT *
    FROM (
        SELECT * FROM starters
        UNION ALL
        SELECT * FROM substitutes ANTI JOIN starters USING (game_id, club_id, player_id)
    )
    LEFT JOIN exits USING (game_id, club_id, player_id)
)
SELECT s.player_id, count(DISTINCT (s.game_id, s.club_id)) AS stints,
    count(*) FILTER (g.club_id = s.club_id) AS goals_for,
    count(*) FILTER (g.club_id <> s.club_id) AS goals_against,
    goals_for - goals_against AS plus_minus
FROM stints s
LEFT JOIN timed g ON g.game_id = s.game_id AND g.event_type = 'goal'
    AND g.event_minute > came_on AND g.event_minute <= coalesce(went_off, 9223372036854775807)
GROUP BY s.player_id
