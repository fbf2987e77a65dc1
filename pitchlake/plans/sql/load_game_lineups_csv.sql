SELECT
    fields[1] AS game_lineups_id,
    fields[2]::BIGINT AS game_id,
    fields[3]::BIGINT AS club_id,
    fields[4]::BIGINT AS player_id,
    fields[5] AS type,
    fields[6] AS position,
    fields[7]::BIGINT AS number,
    fields[8]::BIGINT AS team_captain,
    fields[9]::DATE AS date,
    fields[10] AS player_name
FROM checked_records
WHERE entity = 'game_lineups' AND reason IS NULL
