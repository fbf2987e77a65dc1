SELECT
    fields[1]::BIGINT AS player_id,
    fields[2] AS first_name,
    fields[3] AS last_name,
    fields[4] AS country_of_citizenship,
    fields[5]::BIGINT AS current_club_id,
    fields[6] AS country_of_birth,
    fields[7]::DATE AS date_of_birth,
    fields[8] AS main_position,
    fields[9] AS sub_position,
    fields[10] AS foot,
    fields[11]::BIGINT AS height_in_cm,
    fields[12]::BIGINT AS market_value_in_eur,
    fields[13] AS contract_expiration_date,
    fields[14] AS name,
    fields[15] AS player_code,
    fields[16] AS city_of_birth,
    fields[17]::BIGINT AS highest_market_value_in_eur,
    fields[18] AS agent_name,
    fields[19] AS image_url,
    fields[20] AS url,
    fields[21] AS current_club_domestic_competition_id,
    fields[22] AS current_club_name,
    delivered_on,
    record_id
FROM checked_records
WHERE entity = 'players' AND reason IS NULL
