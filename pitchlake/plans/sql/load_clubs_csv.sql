SELECT
    fields[1]::BIGINT AS club_id,
    fields[2] AS name,
    fields[3] AS domestic_competition_id,
    fields[4] AS stadium_name,
    fields[5]::BIGINT AS stadium_seats,
    fields[6] AS coach_name,
    fields[7]::BIGINT AS total_market_value,
    fields[8]::DOUBLE AS average_age,
    fields[9]::BIGINT AS foreigners_number,
    fields[10]::DOUBLE AS foreigners_percentage,
    fields[11]::BIGINT AS national_team_players,
    fields[12] AS net_transfer_record,
    fields[13]::BIGINT AS last_season,
    fields[14] AS filename,
    fields[15] AS url
FROM checked_records
WHERE entity = 'clubs' AND reason IS NULL
