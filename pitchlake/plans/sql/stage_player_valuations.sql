SELECT
    player_id,
    date,
    market_value_in_eur
FROM kept_player_valuations
