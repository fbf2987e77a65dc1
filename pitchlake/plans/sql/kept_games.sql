SELECT *
FROM games_raw
WHERE game_id IS NOT NULL
    AND competition_id IS NOT NULL
    AND date IS NOT NULL
    AND home_club_id IS NOT NULL
    AND away_club_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY competition_id, date, home_club_id, away_club_id, season, home_club_goals,
        away_club_goals, round_name, home_club_manager_name, away_club_manager_name, stadium,
        attendance, referee, url, home_club_formation, away_club_formation, home_club_name,
        away_club_name, aggregate, competition_type
) = 1
