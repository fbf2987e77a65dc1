SELECT
    game_event_id,
    game_id,
    club_id,
    player_id,
    event_type,
    event_minute,
    coalesce(player_in_id, -1) AS player_in_id,
    coalesce(player_assist_id, -1) AS player_assist_id,
    regexp_replace(coalesce(description, 'N/A'), '^,[ \t\n\v\f\r]*', '') AS description
FROM kept_game_events
