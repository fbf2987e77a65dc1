SELECT DISTINCT game_event_id, game_id, player_id,
    coalesce(type, 'Unknown') AS lineup_type,
    coalesce(position, 'Unknown') AS lineup_position,
    e.club_id <> l.club_id AS own_goal
FROM game_events_raw e
JOIN game_lineups_raw l USING (game_id, player_id)
WHERE event_type = 'goal' AND game_event_id IS NOT NULL AND game_lineups_id IS NOT NULL
    AND e.club_id IS NOT NULL AND l.club_id IS NOT NULL
