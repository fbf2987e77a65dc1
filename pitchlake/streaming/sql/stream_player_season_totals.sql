SELECT player_id, year(date - INTERVAL 6 MONTH) AS season, count(*) AS matches,
    sum(coalesce(goals, 0))::BIGINT AS goals,
    sum(coalesce(assists, 0))::BIGINT AS assists,
    sum(coalesce(minutes_played, 0))::BIGINT AS minutes_played
FROM stage_appearances
GROUP BY ALL
