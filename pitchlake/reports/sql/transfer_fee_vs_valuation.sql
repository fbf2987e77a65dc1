SELECT t.player_id, transfer_date, from_club_name, to_club_name, transfer_fee,
    v.date AS valuation_date, market_value AS valuation,
    CASE WHEN market_value > 0 THEN transfer_fee / market_value END AS fee_ratio
FROM stage_transfers t
ASOF LEFT JOIN daily_valuations v ON v.player_id = t.player_id AND v.date <= t.transfer_date
WHERE transfer_fee > 0
