WITH seasons AS (
    SELECT player_id, name AS club,
        (year(date - INTERVAL 6 MONTH) % 100) || '/' || (year(date + INTERVAL 6 MONTH) % 100)
            AS temporada,
        sum(goals)::BIGINT AS goals_per_club,
        sum(assists)::BIGINT AS assists_per_club,
        sum(yellow_cards)::BIGINT AS yellow_cards_per_club,
        sum(red_cards)::BIGINT AS red_cards_per_club,
        sum(minutes_played)::BIGINT AS minutes_played_per_club,
        count(*) AS matches_played
    FROM stage_appearances
    JOIN stage_clubs ON club_id = player_club_id
    GROUP BY ALL
)
SELECT player_id, club, temporada, first_name || ' ' || last_name AS player_name,
    seasons.* EXCLUDE (player_id, club, temporada),
    sign(goals_per_club) * ((200 * abs(goals_per_club) + matches_played) // (2 * matches_played))
        / 100 AS avg_goals_per_match,
    (sum(goals_per_club) OVER career)::BIGINT AS total_goals,
    (sum(assists_per_club) OVER career)::BIGINT AS total_assists,
    (sum(yellow_cards_per_club) OVER career)::BIGINT AS total_yellow_cards,
    (sum(red_cards_per_club) OVER career)::BIGINT AS total_red_cards,
    (sum(minutes_played_per_club) OVER career)::BIGINT AS total_minutes_played
FROM seasons
JOIN stage_players USING (player_id)
WINDOW career AS (PARTITION BY player_id)
