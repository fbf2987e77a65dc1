WITH courses AS (
    SELECT r.club_id, season, points_won,
        min((home_score - away_score) * if(r.club_id = home_club_id, 1, -1)) < 0 AS trailed,
        max((home_score - away_score) * if(r.club_id = home_club_id, 1, -1)) > 0 AS led
    FROM club_results r
    JOIN goal_timeline USING (game_id)
    GROUP BY game_id, r.club_id, season, points_won, home_club_goals, away_club_goals
    HAVING max(home_score) = home_club_goals AND max(away_score) = away_club_goals
)
SELECT club_id, season,
    count(*) FILTER (trailed) AS games_trailed,
    coalesce(sum(points_won) FILTER (trailed), 0)::BIGINT AS points_rescued,
    count(*) FILTER (led) AS games_led,
    coalesce(sum(3 - points_won) FILTER (led), 0)::BIGINT AS points_dropped
FROM courses
GROUP BY ALL
