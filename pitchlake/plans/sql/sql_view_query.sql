SELECT competition_id, name AS competition_name, season, count(*) AS games,
    count(*) FILTER (margin > 0) AS home_wins,
    count(*) FILTER (margin = 0) AS draws,
    count(*) FILTER (margin < 0) AS away_wins,
    avg(margin) AS home_goal_margin
FROM (SELECT *, home_club_goals - away_club_goals AS margin FROM stage_games)
JOIN stage_competitions USING (competition_id)
WHERE margin IS NOT NULL
GROUP BY ALL
