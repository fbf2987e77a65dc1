SELECT *
FROM clubs_raw
WHERE club_id IS NOT NULL
    AND name IS NOT NULL
    AND domestic_competition_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY club_id
    ORDER BY name, domestic_competition_id, stadium_name, stadium_seats, coach_name,
        total_market_value, average_age, foreigners_number, foreigners_percentage,
        national_team_players, net_transfer_record, last_season, filename, url
) = 1
