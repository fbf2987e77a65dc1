WITH cells AS (
    SELECT 'appearances' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM appearances_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'club_games' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM club_games_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'clubs' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM clubs_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'competitions' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitions_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'game_events' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM game_events_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'game_lineups' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM game_lineups_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'games' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM games_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'player_valuations' AS entity, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM player_valuations_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'players' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM players_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'transfers' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM transfers_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
),
declared AS (
    SELECT 'appearances' AS entity, * FROM (DESCRIBE appearances_raw)
    UNION ALL SELECT 'club_games' AS entity, * FROM (DESCRIBE club_games_raw)
    UNION ALL SELECT 'clubs' AS entity, * FROM (DESCRIBE clubs_raw)
    UNION ALL SELECT 'competitions' AS entity, * FROM (DESCRIBE competitions_raw)
    UNION ALL SELECT 'game_events' AS entity, * FROM (DESCRIBE game_events_raw)
    UNION ALL SELECT 'game_lineups' AS entity, * FROM (DESCRIBE game_lineups_raw)
    UNION ALL SELECT 'games' AS entity, * FROM (DESCRIBE games_raw)
    UNION ALL SELECT 'player_valuations' AS entity, * FROM (DESCRIBE player_valuations_raw)
    UNION ALL SELECT 'players' AS entity, * FROM (DESCRIBE players_raw)
    UNION ALL SELECT 'transfers' AS entity, * FROM (DESCRIBE transfers_raw)
)
SELECT entity, column_name,
    count(cells.entity) AS row_count,
    count(cells.entity) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
FROM declared
LEFT JOIN cells USING (entity, column_name)
GROUP BY entity, column_name, column_type
