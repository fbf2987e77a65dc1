SELECT competition_id, year(date - INTERVAL 6 MONTH) AS season, player_club_id AS club_id,
    count(*) AS appearances
FROM stage_appearances
GROUP BY ALL
