SELECT game_id, club_id,
    count(DISTINCT player_id) FILTER (type = 'starter') AS starters,
    count(DISTINCT player_id) FILTER (type = 'starter' AND position = 'Goalkeeper') AS goalkeepers,
    count(DISTINCT player_id) FILTER (team_captain = 1) AS captains,
    count(DISTINCT player_id) FILTER (entries > 1) AS repeated_players,
    [starters, goalkeepers, captains, repeated_players] = [11, 1, 1, 0] AS is_valid
FROM (
    SELECT *, count(*) OVER (PARTITION BY game_id, club_id, player_id) AS entries
    FROM stage_game_lineups
)
GROUP BY game_id, club_id
