SELECT player_id, transfer_date, from_club_name, to_club_name,
    lag(transfer_date) OVER career AS previous_date,
    lag(to_club_name) OVER career AS previous_club_name
FROM dedupe_transfers
WINDOW career AS (PARTITION BY player_id ORDER BY transfer_date, from_club_name, to_club_name)
QUALIFY lower(trim(previous_club_name, ' ')) <> lower(trim(from_club_name, ' '))
