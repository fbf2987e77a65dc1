WITH links (entity, column_name, parent, checked_rows, orphans) AS (
    SELECT 'appearances', 'game_id', 'games', count(*),
        list(c.game_id) FILTER (p.game_id IS NULL)
    FROM stage_appearances c LEFT JOIN stage_games p ON p.game_id = c.game_id
    UNION ALL
    SELECT 'appearances', 'player_id', 'players', count(*),
        list(c.player_id) FILTER (p.player_id IS NULL)
    FROM stage_appearances c LEFT JOIN stage_players p ON p.player_id = c.player_id
    UNION ALL
    SELECT 'appearances', 'player_club_id', 'clubs', count(*),
        list(c.player_club_id) FILTER (p.club_id IS NULL)
    FROM stage_appearances c LEFT JOIN stage_clubs p ON p.club_id = c.player_club_id
    UNION ALL
    SELECT 'appearances', 'competition_id', 'competitions', count(*),
        list(c.competition_id) FILTER (p.competition_id IS NULL)
    FROM stage_appearances c LEFT JOIN stage_competitions p ON p.competition_id = c.competition_id
    UNION ALL
    SELECT 'clubs', 'domestic_competition_id', 'competitions', count(*),
        list(c.domestic_competition_id) FILTER (p.competition_id IS NULL)
    FROM stage_clubs c
    LEFT JOIN stage_competitions p ON p.competition_id = c.domestic_competition_id
    UNION ALL
    SELECT 'game_events', 'game_id', 'games', count(*),
        list(c.game_id) FILTER (p.game_id IS NULL)
    FROM stage_game_events c LEFT JOIN stage_games p ON p.game_id = c.game_id
    UNION ALL
    SELECT 'game_events', 'club_id', 'clubs', count(*),
        list(c.club_id) FILTER (p.club_id IS NULL)
    FROM stage_game_events c LEFT JOIN stage_clubs p ON p.club_id = c.club_id
    UNION ALL
    SELECT 'game_events', 'player_id', 'players', count(*),
        list(c.player_id) FILTER (p.player_id IS NULL)
    FROM stage_game_events c LEFT JOIN stage_players p ON p.player_id = c.player_id
    UNION ALL
    SELECT 'game_lineups', 'game_id', 'games', count(*),
        list(c.game_id) FILTER (p.game_id IS NULL)
    FROM stage_game_lineups c LEFT JOIN stage_games p ON p.game_id = c.game_id
    UNION ALL
    SELECT 'game_lineups', 'club_id', 'clubs', count(*),
        list(c.club_id) FILTER (p.club_id IS NULL)
    FROM stage_game_lineups c LEFT JOIN stage_clubs p ON p.club_id = c.club_id
    UNION ALL
    SELECT 'game_lineups', 'player_id', 'players', count(*),
        list(c.player_id) FILTER (p.player_id IS NULL)
    FROM stage_game_lineups c LEFT JOIN stage_players p ON p.player_id = c.player_id
    UNION ALL
    SELECT 'games', 'competition_id', 'competitions', count(*),
        list(c.competition_id) FILTER (p.competition_id IS NULL)
    FROM stage_games c LEFT JOIN stage_competitions p ON p.competition_id = c.competition_id
    UNION ALL
    SELECT 'games', 'home_club_id', 'clubs', count(*),
        list(c.home_club_id) FILTER (p.club_id IS NULL)
    FROM stage_games c LEFT JOIN stage_clubs p ON p.club_id = c.home_club_id
    UNION ALL
    SELECT 'games', 'away_club_id', 'clubs', count(*),
        list(c.away_club_id) FILTER (p.club_id IS NULL)
    FROM stage_games c LEFT JOIN stage_clubs p ON p.club_id = c.away_club_id
    UNION ALL
    SELECT 'player_valuations', 'player_id', 'players', count(*),
        list(c.player_id) FILTER (p.player_id IS NULL)
    FROM stage_player_valuations c LEFT JOIN stage_players p ON p.player_id = c.player_id
    UNION ALL
    SELECT 'players', 'current_club_id', 'clubs', count(*),
        list(c.current_club_id) FILTER (p.club_id IS NULL)
    FROM stage_players c LEFT JOIN stage_clubs p ON p.club_id = c.current_club_id
    UNION ALL
    SELECT 'transfers', 'player_id', 'players', count(*),
        list(c.player_id) FILTER (p.player_id IS NULL)
    FROM stage_transfers c LEFT JOIN stage_players p ON p.player_id = c.player_id
)
SELECT entity, column_name, parent, checked_rows, coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(len(list_distinct(orphans)), 0) AS orphan_keys
FROM links
