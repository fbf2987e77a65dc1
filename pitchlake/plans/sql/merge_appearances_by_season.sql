WITH changes AS (
    SELECT *
    FROM delivered_appearances
    WHERE appearance_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL
        AND player_club_id IS NOT NULL AND competition_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY appearance_id ORDER BY delivered_on DESC, record_id DESC
    ) = 1
),
versions AS (
    SELECT date, goals, true AS was_stored,
        appearance_id NOT IN (SELECT appearance_id FROM changes) AS is_stored
    FROM stage_appearances
    UNION ALL
    SELECT date, goals, false, true FROM changes
)
SELECT year(date - INTERVAL 6 MONTH) AS season,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (is_stored) AS rows_after,
    coalesce(sum(goals) FILTER (is_stored), 0)::BIGINT AS goals_after,
    bool_or(was_stored <> is_stored) AS touched
FROM versions
GROUP BY ALL
