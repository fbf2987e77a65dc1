SELECT club_id, player_assist_id AS provider_id, player_id AS scorer_id, count(*) AS goals,
    count(*) / sum(count(*)) OVER (PARTITION BY club_id) AS share,
    rank() OVER (PARTITION BY club_id ORDER BY count(*) DESC) AS place
FROM stage_game_events
WHERE event_type = 'goal' AND player_assist_id <> -1 AND player_assist_id <> player_id
GROUP BY club_id, player_assist_id, player_id
QUALIFY place <= 3
