SELECT appearance_id, player_id, date,
    row_number() OVER so_far AS career_no,
    (sum(coalesce(goals, 0)) OVER so_far)::BIGINT AS career_goals,
    (sum(coalesce(minutes_played, 0)) OVER recent)::BIGINT AS minutes_last_90_days
FROM stage_appearances
WHERE date IS NOT NULL
WINDOW so_far AS (PARTITION BY player_id ORDER BY date, appearance_id),
    recent AS (PARTITION BY player_id ORDER BY date RANGE INTERVAL 89 DAYS PRECEDING)
