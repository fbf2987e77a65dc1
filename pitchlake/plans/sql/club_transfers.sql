SELECT club_id, club_name, nationals AS national_players_count,
    squad - nationals AS foreign_players_count,
    sales AS total_sales, acquisitions AS total_acquisitions, sales - acquisitions AS net_transfers
FROM (
    SELECT club_id, c.name AS club_name,
        (SELECT count(*) FROM stage_players WHERE current_club_id = club_id) AS squad,
        (SELECT count(*) FROM stage_players
            WHERE current_club_id = club_id AND country_of_citizenship = country_name) AS nationals,
        (SELECT coalesce(sum(transfer_fee), 0)::BIGINT FROM stage_transfers
            WHERE transfer_fee > 0 AND from_club_name = c.name) AS sales,
        (SELECT coalesce(sum(transfer_fee), 0)::BIGINT FROM stage_transfers
            WHERE transfer_fee > 0 AND to_club_name = c.name) AS acquisitions
    FROM stage_clubs c
    JOIN stage_competitions ON competition_id = domestic_competition_id
)
WHERE squad > 0 AND sales + acquisitions > 0
