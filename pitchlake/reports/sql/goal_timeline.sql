WITH scores AS (
    SELECT game_event_id, game_id, row_number() OVER so_far AS goal_no, event_minute, club_id,
        count(*) FILTER (club_id = home_club_id) OVER so_far AS home_score,
        count(*) FILTER (club_id = away_club_id) OVER so_far AS away_score,
        (home_score - away_score) * if(club_id = home_club_id, 1, -1) AS margin
    FROM stage_game_events
    JOIN stage_games USING (game_id)
    WHERE event_type = 'goal' AND event_minute IS NOT NULL AND home_club_id <> away_club_id
        AND club_id IN (home_club_id, away_club_id)
    WINDOW so_far AS (PARTITION BY game_id ORDER BY event_minute, game_event_id)
)
SELECT * EXCLUDE (margin),
    CASE margin
        WHEN 0 THEN 'equaliser' WHEN 1 THEN 'lead' ELSE if(margin < 0, 'behind', 'extends')
    END AS effect
FROM scores
