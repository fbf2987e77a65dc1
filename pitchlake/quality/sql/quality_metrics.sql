WITH counts (entity, raw_rows, null_key_rows, stage_rows) AS (
    SELECT 'appearances', count(*), count(*) FILTER (appearance_id IS NULL OR game_id IS NULL OR
        player_id IS NULL OR player_club_id IS NULL OR competition_id IS NULL),
        (SELECT count(*) FROM kept_appearances)
    FROM appearances_raw
    UNION ALL
    SELECT 'club_games', count(*), count(*) FILTER (game_id IS NULL OR club_id IS NULL OR
        opponent_id IS NULL),
        (SELECT count(*) FROM kept_club_games)
    FROM club_games_raw
    UNION ALL
    SELECT 'clubs', count(*), count(*) FILTER (club_id IS NULL OR name IS NULL OR
        domestic_competition_id IS NULL),
        (SELECT count(*) FROM kept_clubs)
    FROM clubs_raw
    UNION ALL
    SELECT 'competitions', count(*), count(*) FILTER (competition_id IS NULL OR name IS NULL OR
        type IS NULL OR country_id IS NULL OR confederation IS NULL),
        (SELECT count(*) FROM kept_competitions)
    FROM competitions_raw
    UNION ALL
    SELECT 'game_events', count(*), count(*) FILTER (game_event_id IS NULL OR game_id IS NULL OR
        club_id IS NULL OR player_id IS NULL),
        (SELECT count(*) FROM kept_game_events)
    FROM game_events_raw
    UNION ALL
    SELECT 'game_lineups', count(*), count(*) FILTER (game_lineups_id IS NULL OR game_id IS NULL
        OR club_id IS NULL OR player_id IS NULL),
        (SELECT count(*) FROM kept_game_lineups)
    FROM game_lineups_raw
    UNION ALL
    SELECT 'games', count(*), count(*) FILTER (game_id IS NULL OR competition_id IS NULL OR
        date IS NULL OR home_club_id IS NULL OR away_club_id IS NULL),
        (SELECT count(*) FROM kept_games)
    FROM games_raw
    UNION ALL
    SELECT 'player_valuations', count(*), count(*) FILTER (player_id IS NULL OR date IS NULL OR
        market_value_in_eur IS NULL),
        (SELECT count(*) FROM kept_player_valuations)
    FROM player_valuations_raw
    UNION ALL
    SELECT 'players', count(*), count(*) FILTER (player_id IS NULL OR first_name IS NULL OR
        last_name IS NULL OR country_of_citizenship IS NULL OR current_club_id IS NULL),
        (SELECT count(*) FROM kept_players)
    FROM players_raw
    UNION ALL
    SELECT 'transfers', count(*), count(*) FILTER (player_id IS NULL OR transfer_date IS NULL OR
        from_club_name IS NULL OR to_club_name IS NULL),
        (SELECT count(*) FROM kept_transfers)
    FROM transfers_raw
)
SELECT entity, raw_rows, null_key_rows, raw_rows - null_key_rows - stage_rows AS duplicate_rows,
    stage_rows, (raw_rows - stage_rows) / nullif(raw_rows, 0) AS reject_rate
FROM counts
