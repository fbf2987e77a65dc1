SELECT *
FROM game_events_raw
WHERE game_event_id IS NULL OR game_id IS NULL OR club_id IS NULL OR player_id IS NULL
