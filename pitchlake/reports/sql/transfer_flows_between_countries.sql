WITH countries AS (
    SELECT c.name, min(country_name) AS country
    FROM stage_clubs c
    JOIN stage_competitions ON competition_id = domestic_competition_id
    GROUP BY c.name
    HAVING count(DISTINCT country_name) = 1
)
SELECT year(transfer_date - INTERVAL 6 MONTH) AS season,
    coalesce(seller.country, 'Unknown') AS from_country,
    coalesce(buyer.country, 'Unknown') AS to_country,
    count(*) AS transfers,
    count(*) FILTER (transfer_fee > 0) AS paid_transfers,
    coalesce(sum(transfer_fee) FILTER (transfer_fee > 0), 0)::BIGINT AS fees
FROM stage_transfers
LEFT JOIN countries seller ON seller.name = from_club_name
LEFT JOIN countries buyer ON buyer.name = to_club_name
GROUP BY ALL
