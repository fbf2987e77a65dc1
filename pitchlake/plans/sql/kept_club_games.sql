SELECT *
FROM club_games_raw
WHERE game_id IS NOT NULL
    AND club_id IS NOT NULL
    AND opponent_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY club_id, opponent_id, hosting, own_goals, opponent_goals, own_position,
        opponent_position, own_manager_name, opponent_manager_name
) = 1
