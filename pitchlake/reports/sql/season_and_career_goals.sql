SELECT *,
    (sum(matches) OVER (PARTITION BY player_id))::BIGINT AS career_matches,
    (sum(goals) OVER (PARTITION BY player_id))::BIGINT AS career_goals
FROM (
    SELECT player_id, year(date - INTERVAL 6 MONTH) AS season, count(*) AS matches,
        sum(goals)::BIGINT AS goals
    FROM stage_appearances
    GROUP BY ALL
)
