SELECT *
FROM players_raw
WHERE player_id IS NOT NULL
    AND first_name IS NOT NULL
    AND last_name IS NOT NULL
    AND country_of_citizenship IS NOT NULL
    AND current_club_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY first_name, last_name, country_of_citizenship, current_club_id, country_of_birth,
        date_of_birth, main_position, sub_position, foot, height_in_cm, market_value_in_eur,
        contract_expiration_date, name, player_code, city_of_birth, highest_market_value_in_eur,
        agent_name, image_url, url, current_club_domestic_competition_id, current_club_name
) = 1
