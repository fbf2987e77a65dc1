SELECT
    game_lineups_id,
    game_id,
    club_id,
    player_id,
    coalesce(type, 'Unknown') AS type,
    coalesce(position, 'Unknown') AS position,
    coalesce(number, -1) AS number,
    coalesce(team_captain, -1) AS team_captain
FROM kept_game_lineups
