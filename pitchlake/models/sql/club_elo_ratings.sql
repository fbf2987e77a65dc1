WITH RECURSIVE played AS (
    SELECT club_id, opponent_id, (sign(scored - conceded) + 1) / 2 AS score,
        dense_rank() OVER (ORDER BY date_trunc('month', date)) AS month_no
    FROM club_results
),
ratings (month_no, club_id, rating) AS (
    SELECT DISTINCT 0, club_id, 1500::DOUBLE FROM played
    UNION ALL
    SELECT own.month_no + 1, own.club_id, own.rating
        + 32 * coalesce(avg(score - 1 / (1 + 10 ^ ((other.rating - own.rating) / 400))), 0)
    FROM ratings own
    LEFT JOIN played ON played.club_id = own.club_id AND played.month_no = own.month_no + 1
    LEFT JOIN ratings other ON other.club_id = opponent_id
    WHERE own.month_no < (SELECT max(month_no) FROM played)
    GROUP BY own.month_no, own.club_id, own.rating
)
SELECT club_id, (SELECT count(*) FROM played WHERE played.club_id = ratings.club_id) AS games,
    arg_max(ratings.rating, month_no) AS rating, max(ratings.rating) AS peak_rating
FROM ratings
GROUP BY club_id
