SELECT player_id, date, max(market_value_in_eur) AS market_value
FROM stage_player_valuations
GROUP BY ALL
