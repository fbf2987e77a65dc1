SELECT club_id, player_id, transfer_date, from_club_name, to_club_name, transfer_fee
FROM stage_transfers
JOIN stage_clubs ON name IN (from_club_name, to_club_name)
