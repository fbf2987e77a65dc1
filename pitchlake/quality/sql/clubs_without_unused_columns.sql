SELECT club_id, name, domestic_competition_id, stadium_name, stadium_seats, coach_name
FROM clubs_raw
