WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY player_id ORDER BY date) AS gap
    FROM (SELECT DISTINCT player_id, date FROM complete_appearances WHERE date IS NOT NULL)
),
runs AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY player_id ORDER BY date) AS run_no
    FROM gaps
)
SELECT player_id, min(date) AS first_date, max(date) AS last_date, count(*) AS match_days
FROM runs
GROUP BY player_id, run_no
