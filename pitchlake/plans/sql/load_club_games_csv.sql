SELECT
    fields[1]::BIGINT AS game_id,
    fields[2]::BIGINT AS club_id,
    fields[3]::BIGINT AS opponent_id,
    fields[4] AS hosting,
    fields[5]::BIGINT AS own_goals,
    fields[6]::BIGINT AS opponent_goals,
    fields[7]::BIGINT AS own_position,
    fields[8]::BIGINT AS opponent_position,
    fields[9] AS own_manager_name,
    fields[10] AS opponent_manager_name
FROM checked_records
WHERE entity = 'club_games' AND reason IS NULL
