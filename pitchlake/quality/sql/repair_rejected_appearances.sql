SELECT appearance_id, game_id, player_id, player_club_id, competition_id, repaired
FROM mended_appearances
