SELECT *
FROM player_valuations_raw
WHERE player_id IS NOT NULL
    AND date IS NOT NULL
    AND market_value_in_eur IS NOT NULL
