WITH spells AS (
    SELECT player_id, row_number() OVER in_time AS spell_no, to_club_name AS club_name,
        transfer_date AS start_date, lead(transfer_date) OVER in_time AS end_date,
        CASE WHEN transfer_fee >= 0 AND lead(transfer_fee) OVER in_time >= 0
                AND lead(from_club_name) OVER in_time = to_club_name
            THEN lead(transfer_fee) OVER in_time - transfer_fee
        END AS resale_profit
    FROM dedupe_transfers
    WINDOW in_time AS (PARTITION BY player_id ORDER BY transfer_date, from_club_name, to_club_name)
)
SELECT s.player_id, spell_no, club_name, start_date, end_date, count(a.date) AS appearances,
    coalesce(sum(goals), 0)::BIGINT AS goals, resale_profit
FROM spells s
LEFT JOIN stage_appearances a ON a.player_id = s.player_id
    AND a.date >= start_date AND a.date < coalesce(end_date, DATE 'infinity')
GROUP BY ALL
