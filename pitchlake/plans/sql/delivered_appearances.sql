SELECT
    fields[1] AS appearance_id,
    fields[2]::BIGINT AS game_id,
    fields[3]::BIGINT AS player_id,
    fields[4]::BIGINT AS player_club_id,
    fields[5] AS competition_id,
    fields[6]::DATE AS date,
    fields[7]::BIGINT AS goals,
    fields[8]::BIGINT AS assists,
    fields[9]::BIGINT AS yellow_cards,
    fields[10]::BIGINT AS red_cards,
    fields[11]::BIGINT AS minutes_played,
    fields[12] AS player_name,
    fields[13]::BIGINT AS player_current_club_id,
    delivered_on,
    record_id
FROM checked_records
WHERE entity = 'appearances' AND reason IS NULL
