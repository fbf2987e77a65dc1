WITH RECURSIVE aliases AS (
    SELECT DISTINCT club_id, lower(trim(name, ' ')) AS alias
    FROM (
        SELECT club_id, name FROM clubs_raw
        UNION ALL SELECT from_club_id, from_club_name FROM transfers_raw
        UNION ALL SELECT to_club_id, to_club_name FROM transfers_raw
    )
    WHERE club_id IS NOT NULL AND alias <> ''
),
linked (club_id, other_id) AS (
    SELECT club_id, club_id FROM aliases
    UNION
    SELECT linked.club_id, b.club_id
    FROM linked
    JOIN aliases a ON a.club_id = other_id
    JOIN aliases b USING (alias)
)
SELECT linked.club_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_ids,
    count(DISTINCT alias) AS group_names
FROM linked
JOIN aliases ON aliases.club_id = other_id
GROUP BY ALL
