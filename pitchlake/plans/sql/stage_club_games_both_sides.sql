SELECT
    game_id,
    club_id,
    opponent_id,
    hosting,
    own_goals,
    opponent_goals,
    coalesce(own_position, -1) AS own_position,
    coalesce(opponent_position, -1) AS opponent_position,
    coalesce(own_manager_name, 'Unknown') AS own_manager_name,
    coalesce(opponent_manager_name, 'Unknown') AS opponent_manager_name
FROM (
    SELECT *
    FROM club_games_raw
    WHERE game_id IS NOT NULL
        AND club_id IS NOT NULL
        AND opponent_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, club_id
        ORDER BY opponent_id, hosting, own_goals, opponent_goals, own_position, opponent_position,
            own_manager_name, opponent_manager_name
    ) = 1
)
