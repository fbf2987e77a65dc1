SELECT game_id, club_id, s.date, count(*) AS starters, count(market_value) AS valued_starters,
    sum(market_value)::BIGINT AS total_value
FROM (
    SELECT DISTINCT game_id, club_id, date, player_id
    FROM stage_game_lineups
    JOIN stage_games USING (game_id)
    WHERE type = 'starter'
) s
ASOF LEFT JOIN daily_valuations v ON v.player_id = s.player_id AND v.date <= s.date
GROUP BY ALL
