WITH surplus AS (
    SELECT * FROM complete_appearances
    EXCEPT ALL
    SELECT * FROM kept_appearances
)
SELECT surplus.*, if(surplus IS NOT DISTINCT FROM kept, 'copy', 'conflict') AS reject_reason
FROM surplus
JOIN kept_appearances kept ON kept.appearance_id = surplus.appearance_id
