SELECT club_id AS club_a, opponent_id AS club_b, count(*) AS games,
    count(*) FILTER (scored > conceded) AS wins_a,
    count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS wins_b,
    sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b,
    max(date) AS last_date, last(game_id ORDER BY date, game_id) AS last_game_id
FROM club_results
WHERE club_id < opponent_id
GROUP BY ALL
