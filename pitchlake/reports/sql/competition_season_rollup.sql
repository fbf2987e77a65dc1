SELECT
    CASE grouping(confederation, competition_id, season)
        WHEN 0 THEN 'season' WHEN 1 THEN 'competition' WHEN 3 THEN 'confederation' ELSE 'total'
    END AS grain,
    confederation, competition_id, season, count(*) AS games,
    len(list_distinct(list(home_club_id) || list(away_club_id))) AS clubs,
    coalesce(sum(home_club_goals + away_club_goals), 0)::BIGINT AS goals,
    avg(attendance) FILTER (attendance >= 0) AS avg_attendance
FROM stage_games
JOIN stage_competitions USING (competition_id)
GROUP BY ROLLUP (confederation, competition_id, season)
HAVING count(*) > 0
