SELECT country_of_citizenship, count(DISTINCT player_id) AS players,
    coalesce(sum(goals), 0)::BIGINT AS goals
FROM stage_players
JOIN stage_appearances USING (player_id)
GROUP BY ALL
