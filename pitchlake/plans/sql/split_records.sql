SELECT *,
    CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM csv_records
