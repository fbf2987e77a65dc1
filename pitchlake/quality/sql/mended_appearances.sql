WITH rejects AS (
    SELECT *,
        if(regexp_full_match(appearance_id, '\d{1,18}_\d{1,18}'),
            split(appearance_id, '_'), NULL)::BIGINT[] AS ids
    FROM appearances_raw
    WHERE appearance_id IS NULL OR game_id IS NULL OR player_id IS NULL
        OR player_club_id IS NULL OR competition_id IS NULL
),
identified AS (
    SELECT * REPLACE (
        coalesce(appearance_id, game_id || '_' || player_id) AS appearance_id,
        coalesce(game_id, ids[1]) AS game_id,
        coalesce(player_id, ids[2]) AS player_id
    )
    FROM rejects
),
filled AS (
    SELECT appearance_id, game_id, player_id,
        coalesce(player_club_id, (
            SELECT min(club_id) FROM stage_game_lineups l
            WHERE l.game_id = a.game_id AND l.player_id = a.player_id
            HAVING count(DISTINCT club_id) = 1
        )) AS player_club_id,
        coalesce(competition_id, (
            SELECT g.competition_id FROM stage_games g WHERE g.game_id = a.game_id
        )) AS competition_id,
        date, goals, assists, yellow_cards, red_cards, minutes_played
    FROM identified a
)
SELECT *,
    appearance_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL
        AND player_club_id IS NOT NULL AND competition_id IS NOT NULL AS repaired
FROM filled
