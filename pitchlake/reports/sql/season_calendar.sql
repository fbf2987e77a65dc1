SELECT season, (season % 100) || '/' || ((season + 1) % 100) AS label,
    min(date) AS first_date, max(date) AS last_date, count(*) AS games
FROM (SELECT date, year(date - INTERVAL 6 MONTH) AS season FROM stage_games)
GROUP BY season
