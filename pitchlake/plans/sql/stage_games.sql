SELECT
    game_id,
    competition_id,
    date,
    home_club_id,
    away_club_id,
    season,
    home_club_goals,
    away_club_goals,
    round_name,
    coalesce(home_club_manager_name, 'Unknown') AS home_club_manager_name,
    coalesce(away_club_manager_name, 'Unknown') AS away_club_manager_name,
    coalesce(stadium, 'Unknown') AS stadium,
    coalesce(attendance, -1) AS attendance,
    coalesce(referee, 'Unknown') AS referee
FROM kept_games
