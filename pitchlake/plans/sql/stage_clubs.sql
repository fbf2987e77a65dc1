SELECT
    club_id,
    name,
    domestic_competition_id,
    stadium_name,
    stadium_seats,
    coalesce(coach_name, 'Unknown') AS coach_name
FROM kept_clubs
