SELECT player_id, date, market_value,
    lag(market_value) OVER so_far AS previous_value,
    CASE WHEN previous_value > 0 THEN (market_value - previous_value) / previous_value END
        AS change_ratio,
    max(market_value) OVER so_far AS peak_value,
    date = max(date) OVER (PARTITION BY player_id) AS is_latest
FROM daily_valuations
WINDOW so_far AS (PARTITION BY player_id ORDER BY date)
