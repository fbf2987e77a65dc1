SELECT *
FROM stage_game_events
