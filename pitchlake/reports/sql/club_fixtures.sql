SELECT club_id, name AS club_name, game_id, date, home_club_id, away_club_id
FROM stage_games
JOIN stage_clubs ON club_id IN (home_club_id, away_club_id)
