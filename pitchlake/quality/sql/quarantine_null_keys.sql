SELECT *,
    concat_ws(',',
        CASE WHEN game_lineups_id IS NULL THEN 'game_lineups_id' END,
        CASE WHEN game_id IS NULL THEN 'game_id' END,
        CASE WHEN club_id IS NULL THEN 'club_id' END,
        CASE WHEN player_id IS NULL THEN 'player_id' END
    ) AS null_columns
FROM game_lineups_raw
WHERE null_columns <> ''
