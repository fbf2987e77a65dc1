SELECT club_id, count(*) AS games, count(*) FILTER (outcome = 'W') AS wins,
    (200 * wins + games) // (2 * games) / 100 AS win_share
FROM club_results
GROUP BY club_id
