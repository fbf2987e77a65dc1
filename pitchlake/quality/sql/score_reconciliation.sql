WITH sides AS (
    SELECT game_id, 'home' AS side, home_club_id AS club_id, home_club_goals AS score
    FROM stage_games
    UNION ALL
    SELECT game_id, 'away', away_club_id, away_club_goals FROM stage_games
),
compared AS (
    SELECT *,
        (SELECT count(*) FILTER (event_type = 'goal' AND e.club_id = s.club_id)
            FROM stage_game_events e
            WHERE e.game_id = s.game_id GROUP BY e.game_id) AS event_goals,
        (SELECT sum(goals)::BIGINT FROM stage_appearances a
            WHERE a.game_id = s.game_id AND player_club_id = s.club_id) AS player_goals,
        (SELECT own_goals FROM stage_club_games_both_sides c
            WHERE c.game_id = s.game_id AND c.club_id = s.club_id) AS listed_goals
    FROM sides s
)
SELECT *,
    (event_goals <> score OR listed_goals <> score OR player_goals > score) IS TRUE AS conflict
FROM compared
