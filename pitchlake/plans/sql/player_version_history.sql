WITH states AS (
    SELECT player_id, current_club_id, market_value_in_eur, NULL::DATE AS valid_from
    FROM stage_players
    UNION ALL
    SELECT player_id, current_club_id, coalesce(market_value_in_eur, 0), delivered_on
    FROM delivered_players
    WHERE player_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
        AND country_of_citizenship IS NOT NULL AND current_club_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY player_id, delivered_on)
),
changed AS (
    SELECT *
    FROM states
    WINDOW in_time AS (PARTITION BY player_id ORDER BY valid_from NULLS FIRST)
    QUALIFY lag(current_club_id) OVER in_time IS DISTINCT FROM current_club_id
        OR lag(market_value_in_eur) OVER in_time IS DISTINCT FROM market_value_in_eur
)
SELECT player_id, row_number() OVER in_time AS version, current_club_id, market_value_in_eur,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changed
WINDOW in_time AS (PARTITION BY player_id ORDER BY valid_from NULLS FIRST)
