SELECT
    fields[1]::BIGINT AS player_id,
    fields[2]::DATE AS date,
    fields[3]::BIGINT AS market_value_in_eur,
    fields[4]::BIGINT AS current_club_id,
    fields[5] AS player_club_domestic_competition_id
FROM checked_records
WHERE entity = 'player_valuations' AND reason IS NULL
