WITH old_cells AS (
    SELECT *
    FROM (SELECT game_id, COLUMNS(* EXCLUDE (game_id))::VARCHAR FROM stage_games)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (game_id))))
),
new_cells AS (
    SELECT *
    FROM (SELECT game_id, COLUMNS(* EXCLUDE (game_id))::VARCHAR FROM upsert_stage_games)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (game_id))))
)
SELECT game_id, delivered_on, column_name, old_value, new_value
FROM old_cells
JOIN new_cells USING (game_id, column_name)
JOIN latest_game_changes USING (game_id)
WHERE old_value IS DISTINCT FROM new_value
