SELECT *
FROM competitions_raw
WHERE competition_id IS NOT NULL
    AND name IS NOT NULL
    AND type IS NOT NULL
    AND country_id IS NOT NULL
    AND confederation IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id
    ORDER BY name, type, country_id, confederation, country_name, domestic_league_code,
        competition_code, url
) = 1
