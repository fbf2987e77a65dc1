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
FROM kept_club_games
