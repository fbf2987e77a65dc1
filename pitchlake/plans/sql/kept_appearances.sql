SELECT *
FROM appearances_raw
WHERE appearance_id IS NOT NULL
    AND game_id IS NOT NULL
    AND player_id IS NOT NULL
    AND player_club_id IS NOT NULL
    AND competition_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY appearance_id
    ORDER BY game_id, player_id, player_club_id, competition_id, date, goals, assists,
        yellow_cards, red_cards, minutes_played, player_name, player_current_club_id
) = 1
