WITH seasons AS (
    SELECT club_id, year(transfer_date - INTERVAL 6 MONTH) AS season,
        coalesce(sum(transfer_fee) FILTER (name = from_club_name), 0)::BIGINT AS sales,
        coalesce(sum(transfer_fee) FILTER (name = to_club_name), 0)::BIGINT AS acquisitions
    FROM stage_transfers
    JOIN stage_clubs ON name IN (from_club_name, to_club_name)
    WHERE transfer_fee > 0
    GROUP BY ALL
)
SELECT *, sales - acquisitions AS net,
    (sum(net) OVER (PARTITION BY club_id ORDER BY season))::BIGINT AS running_net
FROM seasons
