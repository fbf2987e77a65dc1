SELECT 'appearances' AS entity, list(column_name) AS names, list(column_type) AS types
FROM (DESCRIBE appearances_raw)
UNION ALL
SELECT 'club_games', list(column_name), list(column_type)
FROM (DESCRIBE club_games_raw)
UNION ALL
SELECT 'clubs', list(column_name), list(column_type)
FROM (DESCRIBE clubs_raw)
UNION ALL
SELECT 'competitions', list(column_name), list(column_type)
FROM (DESCRIBE competitions_raw)
UNION ALL
SELECT 'game_events', list(column_name), list(column_type)
FROM (DESCRIBE game_events_raw)
UNION ALL
SELECT 'game_lineups', list(column_name), list(column_type)
FROM (DESCRIBE game_lineups_raw)
UNION ALL
SELECT 'games', list(column_name), list(column_type)
FROM (DESCRIBE games_raw)
UNION ALL
SELECT 'player_valuations', list(column_name), list(column_type)
FROM (DESCRIBE player_valuations_raw)
UNION ALL
SELECT 'players', list(column_name), list(column_type)
FROM (DESCRIBE players_raw)
UNION ALL
SELECT 'transfers', list(column_name), list(column_type)
FROM (DESCRIBE transfers_raw)
