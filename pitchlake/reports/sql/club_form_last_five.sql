SELECT club_id, game_id, date, opponent_id, outcome,
    coalesce(string_agg(outcome, '') OVER last_five, '') AS form,
    coalesce(sum(points_won) OVER last_five, 0)::BIGINT AS form_points,
    date - max(date) OVER last_five AS rest_days
FROM club_results
WINDOW last_five AS (
    PARTITION BY club_id ORDER BY date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
