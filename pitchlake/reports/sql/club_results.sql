WITH decided AS (
    SELECT *
    FROM stage_games
    WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
        AND home_club_id <> away_club_id
),
sides AS (
    SELECT *, home_club_id AS club_id, away_club_id AS opponent_id, home_club_goals AS scored,
        away_club_goals AS conceded, home_club_manager_name AS manager_name
    FROM decided
    UNION ALL
    SELECT *, away_club_id, home_club_id, away_club_goals, home_club_goals, away_club_manager_name
    FROM decided
)
SELECT *,
    ['L', 'D', 'W'][2 + sign(scored - conceded)] AS outcome,
    [0, 1, 3][2 + sign(scored - conceded)] AS points_won
FROM sides
