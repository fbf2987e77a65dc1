SELECT main_position, (date - date_of_birth) * 4 // 1461 AS age, count(*) AS valuations,
    quantile_cont(market_value, 0.25) AS p25,
    quantile_cont(market_value, 0.5) AS p50,
    quantile_cont(market_value, 0.75) AS p75
FROM daily_valuations
JOIN stage_players USING (player_id)
WHERE market_value > 0 AND date_of_birth <= date
GROUP BY ALL
