WITH counts (entity, column_name, stage_rows, given_rows, lookalike_rows) AS (
    SELECT 'club_games', 'own_position', count(*),
        count(own_position), count(*) FILTER (own_position = -1)
        FROM kept_club_games
    UNION ALL SELECT 'club_games', 'opponent_position', count(*),
        count(opponent_position), count(*) FILTER (opponent_position = -1)
        FROM kept_club_games
    UNION ALL SELECT 'club_games', 'own_manager_name', count(*),
        count(own_manager_name), count(*) FILTER (own_manager_name = 'Unknown')
        FROM kept_club_games
    UNION ALL SELECT 'club_games', 'opponent_manager_name', count(*),
        count(opponent_manager_name), count(*) FILTER (opponent_manager_name = 'Unknown')
        FROM kept_club_games
    UNION ALL SELECT 'clubs', 'coach_name', count(*),
        count(coach_name), count(*) FILTER (coach_name = 'Unknown')
        FROM kept_clubs
    UNION ALL SELECT 'competitions', 'country_name', count(*),
        count(country_name), count(*) FILTER (country_name = 'International')
        FROM kept_competitions
    UNION ALL SELECT 'competitions', 'domestic_league_code', count(*),
        count(domestic_league_code), count(*) FILTER (domestic_league_code = 'INT')
        FROM kept_competitions
    UNION ALL SELECT 'game_events', 'player_in_id', count(*),
        count(player_in_id), count(*) FILTER (player_in_id = -1)
        FROM kept_game_events
    UNION ALL SELECT 'game_events', 'player_assist_id', count(*),
        count(player_assist_id), count(*) FILTER (player_assist_id = -1)
        FROM kept_game_events
    UNION ALL SELECT 'game_events', 'description', count(*),
        count(description), count(*) FILTER (description = 'N/A')
        FROM kept_game_events
    UNION ALL SELECT 'game_lineups', 'type', count(*),
        count(type), count(*) FILTER (type = 'Unknown')
        FROM kept_game_lineups
    UNION ALL SELECT 'game_lineups', 'position', count(*),
        count(position), count(*) FILTER (position = 'Unknown')
        FROM kept_game_lineups
    UNION ALL SELECT 'game_lineups', 'number', count(*),
        count(number), count(*) FILTER (number = -1)
        FROM kept_game_lineups
    UNION ALL SELECT 'game_lineups', 'team_captain', count(*),
        count(team_captain), count(*) FILTER (team_captain = -1)
        FROM kept_game_lineups
    UNION ALL SELECT 'games', 'home_club_manager_name', count(*),
        count(home_club_manager_name), count(*) FILTER (home_club_manager_name = 'Unknown')
        FROM kept_games
    UNION ALL SELECT 'games', 'away_club_manager_name', count(*),
        count(away_club_manager_name), count(*) FILTER (away_club_manager_name = 'Unknown')
        FROM kept_games
    UNION ALL SELECT 'games', 'stadium', count(*),
        count(stadium), count(*) FILTER (stadium = 'Unknown')
        FROM kept_games
    UNION ALL SELECT 'games', 'attendance', count(*),
        count(attendance), count(*) FILTER (attendance = -1)
        FROM kept_games
    UNION ALL SELECT 'games', 'referee', count(*),
        count(referee), count(*) FILTER (referee = 'Unknown')
        FROM kept_games
    UNION ALL SELECT 'players', 'country_of_birth', count(*),
        count(country_of_birth), count(*) FILTER (country_of_birth = 'Unknown')
        FROM kept_players
    UNION ALL SELECT 'players', 'sub_position', count(*),
        count(sub_position), count(*) FILTER (sub_position = 'Unknown')
        FROM kept_players
    UNION ALL SELECT 'players', 'foot', count(*),
        count(foot), count(*) FILTER (foot = 'Unknown')
        FROM kept_players
    UNION ALL SELECT 'players', 'height_in_cm', count(*),
        count(height_in_cm), count(*) FILTER (height_in_cm = 0)
        FROM kept_players
    UNION ALL SELECT 'players', 'market_value_in_eur', count(*),
        count(market_value_in_eur), count(*) FILTER (market_value_in_eur = 0)
        FROM kept_players
    UNION ALL SELECT 'players', 'contract_expiration_date', count(*),
        count(contract_expiration_date),
        count(*) FILTER (contract_expiration_date = '2099-12-31 23:59:59')
        FROM kept_players
    UNION ALL SELECT 'transfers', 'transfer_fee', count(*),
        count(transfer_fee), count(*) FILTER (transfer_fee = -1)
        FROM kept_transfers
    UNION ALL SELECT 'transfers', 'market_value_in_eur', count(*),
        count(market_value_in_eur), count(*) FILTER (market_value_in_eur = -1)
        FROM kept_transfers
)
SELECT entity, column_name, stage_rows, stage_rows - given_rows AS filled_rows, lookalike_rows,
    filled_rows / nullif(stage_rows, 0) AS filled_share
FROM counts
