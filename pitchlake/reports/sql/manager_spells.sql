WITH marked AS (
    SELECT *,
        lag(manager_name) OVER (PARTITION BY club_id ORDER BY date, game_id) AS predecessor
    FROM club_results
    WHERE manager_name <> 'Unknown'
),
numbered AS (
    SELECT *,
        count(*) FILTER (predecessor IS DISTINCT FROM manager_name)
            OVER (PARTITION BY club_id ORDER BY date, game_id) AS spell_no
    FROM marked
)
SELECT club_id, spell_no, manager_name, min(date) AS first_date, max(date) AS last_date,
    count(*) AS games, avg(points_won) AS points_per_game
FROM numbered
GROUP BY ALL
