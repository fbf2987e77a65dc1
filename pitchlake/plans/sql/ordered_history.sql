SELECT
    row_number() OVER (ORDER BY player_id, transfer_date DESC, from_club, to_club, transfer_fee)
        AS line_no,
    player_id, transfer_date, from_club, to_club, transfer_fee
FROM transfers_summary
