SELECT * EXCLUDE (market_value_in_eur),
    max(transfer_fee) OVER (PARTITION BY to_club_name) AS record_fee
FROM stage_transfers
