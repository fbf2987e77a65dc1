SELECT player_id, first_name || ' ' || last_name AS player_name, transfer_date,
    from_club_name AS from_club, to_club_name AS to_club, transfer_fee,
    (SELECT max(transfer_fee) FROM stage_transfers other WHERE other.player_id = t.player_id)
        AS max_transfer_fee
FROM stage_transfers t
JOIN stage_players USING (player_id)
