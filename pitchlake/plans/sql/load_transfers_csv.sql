SELECT
    fields[1]::BIGINT AS player_id,
    fields[2]::DATE AS transfer_date,
    fields[3] AS from_club_name,
    fields[4] AS to_club_name,
    fields[5]::BIGINT AS transfer_fee,
    fields[6]::BIGINT AS market_value_in_eur,
    fields[7] AS transfer_season,
    fields[8]::BIGINT AS from_club_id,
    fields[9]::BIGINT AS to_club_id,
    fields[10] AS player_name
FROM checked_records
WHERE entity = 'transfers' AND reason IS NULL
