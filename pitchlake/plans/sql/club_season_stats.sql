SELECT club_id, name AS club_name, season,
    count(*) AS total_matches,
    sum(if(away, a, 0))::BIGINT AS goals_scored_as_away,
    sum(if(home, h, 0))::BIGINT AS goals_scored_as_home,
    sum(if(away, a, h))::BIGINT AS total_goals_scored,
    sum(if(home, a, 0))::BIGINT AS goals_conceded_as_away,
    sum(if(away, h, 0))::BIGINT AS goals_conceded_as_home,
    sum(if(home, a, h))::BIGINT AS total_goals_conceded,
    count(*) FILTER (home AND h > a) AS matches_won_as_home,
    count(*) FILTER (away AND a > h) AS matches_won_as_away,
    count(*) FILTER (home AND h = a) AS matches_draw_as_home,
    count(*) FILTER (away AND h = a) AS matches_draw_as_away,
    count(*) FILTER (home AND h < a) AS matches_lost_as_home,
    count(*) FILTER (away AND a < h) AS matches_lost_as_away,
    (200 * (matches_won_as_home + matches_won_as_away) + total_matches) // (2 * total_matches)
        / 100 AS win_percentage_total
FROM (
    SELECT unnest(list_distinct([home_club_id, away_club_id])) AS club_id, *
    FROM stage_games
)
JOIN stage_clubs USING (club_id),
LATERAL (
    SELECT club_id = home_club_id AS home, club_id = away_club_id AS away,
        home_club_goals AS h, away_club_goals AS a
)
GROUP BY club_id, name, season
