SELECT
    fields[1] AS game_event_id,
    fields[2]::BIGINT AS game_id,
    fields[3]::BIGINT AS club_id,
    fields[4]::BIGINT AS player_id,
    fields[5] AS event_type,
    fields[6]::BIGINT AS event_minute,
    fields[7]::BIGINT AS player_in_id,
    fields[8]::BIGINT AS player_assist_id,
    fields[9] AS description,
    fields[10]::DATE AS date
FROM checked_records
WHERE entity = 'game_events' AND reason IS NULL
