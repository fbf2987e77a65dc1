WITH required_counts (entity, required) AS (
    VALUES ('appearances', 5), ('club_games', 3), ('clubs', 3), ('competitions', 5),
        ('game_events', 4), ('game_lineups', 4), ('games', 5), ('player_valuations', 3),
        ('players', 5), ('transfers', 4)
),
files AS (
    SELECT entity, file_name, delivered_on, count(*) FILTER (record_no <> 0) AS data_records,
        regexp_replace(first(body ORDER BY record_id) FILTER (record_no = 0), '^\x{FEFF}', '')
            || ',' AS header
    FROM csv_drift_records
    GROUP BY entity, file_name, delivered_on
),
headers AS (
    SELECT *,
        CASE WHEN regexp_full_match(header, '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
            lower(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '))
            FOR field IN regexp_extract_all(header, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS found
    FROM files
),
judged AS (
    SELECT *,
        CASE
            WHEN names IS NULL THEN 'unknown_entity'
            WHEN header IS NULL OR NOT list_has_any(found, names) THEN 'no_header'
            WHEN found IS NULL OR list_contains(found, '') OR list_unique(found) < len(found)
                THEN 'bad_header'
            WHEN NOT list_has_all(found, names[1:required]) THEN 'missing_required'
            WHEN found = names THEN 'ok'
            WHEN list_sort(found) = list_sort(names) THEN 'reordered'
            ELSE 'changed'
        END AS status,
        status NOT IN ('unknown_entity', 'no_header', 'bad_header') AS is_comparable
    FROM headers
    LEFT JOIN declared_columns USING (entity)
    LEFT JOIN required_counts USING (entity)
)
SELECT entity, file_name, delivered_on, data_records, status,
    CASE WHEN is_comparable THEN coalesce(array_to_string(
        list_sort([name FOR name IN names IF NOT list_contains(found, name)]), ','
    ), '') END AS missing_columns,
    CASE WHEN is_comparable THEN coalesce(array_to_string(
        list_sort([name FOR name IN found IF NOT list_contains(names, name)]), ','
    ), '') END AS unexpected_columns
FROM judged
