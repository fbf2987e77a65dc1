WITH totals AS (
    SELECT competition_id, year(date - INTERVAL 6 MONTH) AS season, player_id,
        sum(coalesce(goals, 0))::BIGINT AS goals,
        sum(coalesce(assists, 0))::BIGINT AS assists,
        sum(coalesce(minutes_played, 0))::BIGINT AS minutes_played
    FROM stage_appearances
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season, player_id,
    rank() OVER (
        PARTITION BY competition_id, season ORDER BY goals DESC, assists DESC, minutes_played
    ) AS place,
    goals, assists, minutes_played,
    CASE WHEN minutes_played > 0 THEN 90 * goals / minutes_played END AS goals_per_90
FROM totals
WHERE goals > 0
QUALIFY place <= 10
