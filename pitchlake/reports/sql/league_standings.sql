SELECT competition_id, season, club_id, count(*) AS played,
    count(*) FILTER (outcome = 'W') AS won,
    count(*) FILTER (outcome = 'D') AS drawn,
    count(*) FILTER (outcome = 'L') AS lost,
    sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against,
    3 * won + drawn AS points,
    rank() OVER (
        PARTITION BY competition_id, season
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    ) AS place
FROM club_results
JOIN stage_competitions USING (competition_id)
WHERE type = 'domestic_league' AND season IS NOT NULL
GROUP BY competition_id, season, club_id
