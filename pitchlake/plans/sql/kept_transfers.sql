SELECT *
FROM transfers_raw
WHERE player_id IS NOT NULL
    AND transfer_date IS NOT NULL
    AND from_club_name IS NOT NULL
    AND to_club_name IS NOT NULL
