SELECT player_id, date AS latest_date, market_value AS latest_value, peak_value
FROM valuation_changes
WHERE is_latest
