SELECT game_event_id, description AS delivered_text,
    regexp_replace(description, '^,[ \t\n\v\f\r]*', '') AS description
FROM game_events_raw
