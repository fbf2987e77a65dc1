SELECT appearance_id, game_id, player_id, player_club_id, c.name AS club_name, country_name
FROM stage_appearances
JOIN stage_clubs c ON club_id = player_club_id
JOIN stage_competitions league ON league.competition_id = domestic_competition_id
