SELECT player_id, delivered_text,
    CASE
        WHEN delivered_text IS NULL THEN TIMESTAMP '2099-12-31 23:59:59'
        WHEN regexp_full_match(trim(delivered_text, ' '),
                '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(delivered_text AS TIMESTAMP)
    END AS contract_expiration_date
FROM (SELECT player_id, contract_expiration_date AS delivered_text FROM players_raw)
