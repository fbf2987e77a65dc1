SELECT club_id,
    sum(if(club_id = home_club_id, home_club_goals, 0))::BIGINT AS home_goals,
    sum(if(club_id = away_club_id, away_club_goals, 0))::BIGINT AS away_goals
FROM (SELECT unnest(list_distinct([home_club_id, away_club_id])) AS club_id, * FROM stage_games)
GROUP BY ALL
