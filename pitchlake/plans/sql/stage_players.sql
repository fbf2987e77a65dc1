SELECT
    player_id,
    first_name,
    last_name,
    country_of_citizenship,
    current_club_id,
    coalesce(country_of_birth, 'Unknown') AS country_of_birth,
    date_of_birth,
    main_position,
    coalesce(sub_position, 'Unknown') AS sub_position,
    coalesce(foot, 'Unknown') AS foot,
    coalesce(height_in_cm, 0) AS height_in_cm,
    coalesce(market_value_in_eur, 0) AS market_value_in_eur,
    CASE
        WHEN contract_expiration_date IS NULL THEN TIMESTAMP '2099-12-31 23:59:59'
        WHEN regexp_full_match(trim(contract_expiration_date, ' '),
                '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(contract_expiration_date AS TIMESTAMP)
    END AS contract_expiration_date
FROM kept_players
