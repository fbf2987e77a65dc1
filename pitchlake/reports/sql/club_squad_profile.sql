SELECT club_id, count(player_id) AS squad_size,
    avg(DATE '2012-07-01' - date_of_birth) / 365.25 AS avg_age,
    avg(height_in_cm) FILTER (height_in_cm > 0) AS avg_height,
    coalesce(sum(market_value_in_eur) FILTER (market_value_in_eur > 0), 0)::BIGINT AS squad_value,
    count(*) FILTER (
        contract_expiration_date >= '2012-07-01' AND contract_expiration_date < '2013-07-01'
    ) AS expiring_contracts,
    count(player_id) FILTER (
        contract_expiration_date IS NULL OR contract_expiration_date = '2099-12-31 23:59:59'
    ) AS unknown_contracts
FROM stage_clubs
LEFT JOIN stage_players ON current_club_id = club_id
GROUP BY club_id
