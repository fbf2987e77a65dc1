SELECT
    fields[1]::BIGINT AS game_id,
    fields[2] AS competition_id,
    fields[3]::DATE AS date,
    fields[4]::BIGINT AS home_club_id,
    fields[5]::BIGINT AS away_club_id,
    fields[6]::BIGINT AS season,
    fields[7]::BIGINT AS home_club_goals,
    fields[8]::BIGINT AS away_club_goals,
    fields[9] AS round_name,
    fields[10] AS home_club_manager_name,
    fields[11] AS away_club_manager_name,
    fields[12] AS stadium,
    fields[13]::BIGINT AS attendance,
    fields[14] AS referee,
    fields[15] AS url,
    fields[16] AS home_club_formation,
    fields[17] AS away_club_formation,
    fields[18] AS home_club_name,
    fields[19] AS away_club_name,
    fields[20] AS aggregate,
    fields[21] AS competition_type,
    delivered_on,
    record_id
FROM checked_records
WHERE entity = 'games' AND reason IS NULL
