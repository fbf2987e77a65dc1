SELECT *, 'kept' AS origin
FROM stage_games
WHERE game_id NOT IN (SELECT game_id FROM latest_game_changes)
UNION ALL
SELECT game_id, competition_id, date, home_club_id, away_club_id, season, home_club_goals,
    away_club_goals, round_name, coalesce(home_club_manager_name, 'Unknown'),
    coalesce(away_club_manager_name, 'Unknown'), coalesce(stadium, 'Unknown'),
    coalesce(attendance, -1), coalesce(referee, 'Unknown'),
    if(game_id IN (SELECT game_id FROM stage_games), 'replaced', 'inserted')
FROM latest_game_changes
