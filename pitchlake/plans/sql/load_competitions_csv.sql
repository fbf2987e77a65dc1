SELECT
    fields[1] AS competition_id,
    fields[2] AS name,
    fields[3] AS type,
    fields[4]::BIGINT AS country_id,
    fields[5] AS confederation,
    fields[6] AS country_name,
    fields[7] AS domestic_league_code,
    fields[8] AS competition_code,
    fields[9] AS url
FROM checked_records
WHERE entity = 'competitions' AND reason IS NULL
