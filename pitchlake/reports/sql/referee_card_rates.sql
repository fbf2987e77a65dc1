SELECT referee, count(DISTINCT game_id) AS games,
    count(*) FILTER (event_type = 'yellow') AS yellow_cards,
    count(*) FILTER (event_type = 'red') AS red_cards,
    (yellow_cards + red_cards) / games AS cards_per_game,
    count(*) FILTER (event_type IN ('yellow', 'red') AND club_id = away_club_id)
        / nullif(yellow_cards + red_cards, 0) AS away_card_share
FROM stage_games
JOIN stage_game_events USING (game_id)
WHERE referee <> 'Unknown'
GROUP BY referee
