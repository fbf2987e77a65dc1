WITH spellings AS (
    SELECT club_id, name FROM clubs_raw
    UNION SELECT from_club_id, from_club_name FROM transfers_raw
    UNION SELECT to_club_id, to_club_name FROM transfers_raw
),
candidates AS (
    SELECT lower(trim(name, ' ')) AS alias, 'name' AS rule, club_id FROM stage_clubs
    UNION
    SELECT lower(trim(spellings.name, ' ')), 'alias', listed.club_id
    FROM spellings
    JOIN club_alias_groups own USING (club_id)
    JOIN club_alias_groups other ON other.group_id = own.group_id
    JOIN stage_clubs listed ON listed.club_id = other.club_id
),
named AS (
    SELECT alias, rule, min(club_id) AS club_id
    FROM candidates
    WHERE alias <> ''
    GROUP BY alias, rule
    HAVING count(*) = 1
    QUALIFY row_number() OVER (PARTITION BY alias ORDER BY rule = 'alias') = 1
)
SELECT player_id, transfer_date, from_club_name, to_club_name,
    coalesce(transfer_fee, -1) AS transfer_fee,
    coalesce(seller.club_id, seller_name.club_id) AS seller_club_id,
    if(seller.club_id IS NULL, coalesce(seller_name.rule, 'none'), 'id') AS seller_rule,
    coalesce(buyer.club_id, buyer_name.club_id) AS buyer_club_id,
    if(buyer.club_id IS NULL, coalesce(buyer_name.rule, 'none'), 'id') AS buyer_rule
FROM kept_transfers
LEFT JOIN stage_clubs seller ON seller.club_id = from_club_id
LEFT JOIN stage_clubs buyer ON buyer.club_id = to_club_id
LEFT JOIN named seller_name ON seller_name.alias = lower(trim(from_club_name, ' '))
LEFT JOIN named buyer_name ON buyer_name.alias = lower(trim(to_club_name, ' '))
