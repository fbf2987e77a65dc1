SELECT *
FROM kept_game_lineups
