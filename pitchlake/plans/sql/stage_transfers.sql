SELECT
    player_id,
    transfer_date,
    from_club_name,
    to_club_name,
    coalesce(transfer_fee, -1) AS transfer_fee,
    coalesce(market_value_in_eur, -1) AS market_value_in_eur
FROM kept_transfers
