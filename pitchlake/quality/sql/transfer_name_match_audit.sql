WITH mentioned AS (
    SELECT club_name, count(*) AS mentions,
        coalesce(sum(transfer_fee) FILTER (transfer_fee > 0), 0)::BIGINT AS fees
    FROM (SELECT unnest([from_club_name, to_club_name]) AS club_name, * FROM stage_transfers)
    GROUP BY club_name
),
matched AS (
    SELECT *,
        (SELECT count(*) FROM stage_clubs WHERE name = club_name) AS exact_clubs,
        (SELECT count(*) FROM stage_clubs
            WHERE lower(trim(name, ' ')) = lower(trim(club_name, ' '))) AS loose_clubs
    FROM mentioned
)
SELECT *,
    CASE
        WHEN exact_clubs > 0 THEN if(exact_clubs = 1, 'matched', 'ambiguous')
        ELSE if(loose_clubs > 0, 'misspelt', 'unknown')
    END AS status
FROM matched
