SELECT *
FROM game_lineups_raw
WHERE game_lineups_id IS NOT NULL
    AND game_id IS NOT NULL
    AND club_id IS NOT NULL
    AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_lineups_id
    ORDER BY game_id, club_id, player_id, type, position, number, team_captain, date, player_name
) = 1
