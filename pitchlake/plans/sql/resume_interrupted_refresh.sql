SELECT 'stage' AS layer, 'appearances' AS table_name, count(*) AS row_count, 1::BIGINT AS attempt
FROM stage_appearances
UNION ALL SELECT 'stage', 'club_games', count(*), 1 FROM stage_club_games
UNION ALL SELECT 'stage', 'clubs', count(*), 1 FROM stage_clubs
UNION ALL SELECT 'stage', 'competitions', count(*), 1 FROM stage_competitions
UNION ALL SELECT 'stage', 'game_events', count(*), 1 FROM stage_game_events
UNION ALL SELECT 'stage', 'game_lineups', count(*), 1 FROM stage_game_lineups
UNION ALL SELECT 'stage', 'games', count(*), 1 FROM stage_games
UNION ALL SELECT 'stage', 'player_valuations', count(*), 1 FROM stage_player_valuations
UNION ALL SELECT 'stage', 'players', count(*), 1 FROM stage_players
UNION ALL SELECT 'stage', 'transfers', count(*), 1 FROM stage_transfers
UNION ALL SELECT 'analytics', 'clubs_stats', count(*), 2 FROM club_season_stats
UNION ALL SELECT 'analytics', 'clubs_transfers', count(*), 2 FROM club_transfers
UNION ALL SELECT 'analytics', 'player_stats', count(*), 2 FROM player_season_stats
UNION ALL SELECT 'analytics', 'transfers_summary', count(*), 2 FROM transfers_summary
