SELECT club_name,
    coalesce(sum(transfer_fee) FILTER (club_name = from_club_name), 0)::BIGINT AS sales,
    coalesce(sum(transfer_fee) FILTER (club_name = to_club_name), 0)::BIGINT AS acquisitions,
    sales - acquisitions AS net
FROM (
    SELECT unnest(list_distinct([from_club_name, to_club_name])) AS club_name, *
    FROM stage_transfers
)
WHERE transfer_fee > 0
GROUP BY club_name
