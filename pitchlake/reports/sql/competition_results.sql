SELECT competition_id,
    count(*) FILTER (home_club_goals > away_club_goals) AS home_wins,
    count(*) FILTER (home_club_goals = away_club_goals) AS draws,
    count(*) FILTER (home_club_goals < away_club_goals) AS away_wins,
    count(*) FILTER (home_club_goals IS NULL OR away_club_goals IS NULL) AS without_score
FROM stage_games
GROUP BY ALL
