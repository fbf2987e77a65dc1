SELECT club_id, date_trunc('week', date)::DATE AS week_start,
    count(DISTINCT game_event_id) AS events,
    count(DISTINCT game_event_id) FILTER (event_type = 'goal') AS goals,
    count(DISTINCT game_event_id) FILTER (event_type IN ('yellow', 'red')) AS cards,
    count(DISTINCT game_event_id) FILTER (event_type = 'substitution') AS substitutions
FROM game_events_raw
WHERE game_event_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL
    AND player_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
