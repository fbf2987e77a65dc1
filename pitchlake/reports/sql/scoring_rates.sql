SELECT player_id,
    sign(goals) * ((200 * abs(goals) + matches) // (2 * matches)) / 100 AS goals_per_match,
    sign(minutes * goals) * ((200 * abs(minutes) + abs(goals)) // nullif(2 * abs(goals), 0)) / 100
        AS minutes_per_goal
FROM (
    SELECT player_id, count(*) AS matches, sum(goals) AS goals, sum(minutes_played) AS minutes
    FROM stage_appearances
    GROUP BY player_id
)
