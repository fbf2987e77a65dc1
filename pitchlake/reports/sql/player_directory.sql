SELECT player_id, first_name || ' ' || last_name AS player_name
FROM stage_players
