SELECT
    competition_id,
    name,
    type,
    country_id,
    confederation,
    coalesce(country_name, 'International') AS country_name,
    coalesce(domestic_league_code, 'INT') AS domestic_league_code
FROM kept_competitions
