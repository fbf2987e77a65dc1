WITH roles AS (
    SELECT club_id, player_id, game_id,
        bool_or(type = 'starter') AS started,
        bool_or(type = 'bench') AS benched,
        bool_or(team_captain = 1) AS captained
    FROM stage_game_lineups
    GROUP BY ALL
),
positions AS (
    SELECT club_id, player_id, position AS usual_position
    FROM stage_game_lineups
    WHERE position <> 'Unknown'
    GROUP BY club_id, player_id, position
    QUALIFY row_number() OVER (
        PARTITION BY club_id, player_id ORDER BY count(DISTINCT game_id) DESC, position
    ) = 1
)
SELECT club_id, player_id, count(*) AS named,
    count(*) FILTER (started) AS starts,
    count(*) FILTER (benched AND NOT started AND played) AS bench_used,
    count(*) FILTER (benched AND NOT started AND NOT played) AS bench_unused,
    count(*) FILTER (captained) AS captaincies,
    usual_position
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM stage_appearances a WHERE a.game_id = r.game_id AND a.player_id = r.player_id
    ) AS played
    FROM roles r
)
LEFT JOIN positions USING (club_id, player_id)
GROUP BY ALL
