SELECT *
FROM game_events_raw
WHERE game_event_id IS NOT NULL
    AND game_id IS NOT NULL
    AND club_id IS NOT NULL
    AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_event_id
    ORDER BY game_id, club_id, player_id, event_type, event_minute, player_in_id,
        player_assist_id, description, date
) = 1
