SELECT *
FROM delivered_games
WHERE game_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL
    AND home_club_id IS NOT NULL AND away_club_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivered_on DESC, record_id DESC) = 1
