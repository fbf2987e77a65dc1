SELECT * FROM stage_appearances
UNION ALL
SELECT * EXCLUDE (repaired)
FROM mended_appearances
WHERE repaired AND appearance_id NOT IN (SELECT appearance_id FROM stage_appearances)
QUALIFY row_number() OVER (
    PARTITION BY appearance_id
    ORDER BY game_id, player_id, player_club_id, competition_id, date, goals, assists,
        yellow_cards, red_cards, minutes_played
) = 1
