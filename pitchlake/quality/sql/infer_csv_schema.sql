WITH headers AS (
    SELECT entity, arg_min(fields, record_id) AS header
    FROM split_records
    WHERE record_no = 0 AND fields IS NOT NULL
    GROUP BY entity
),
cells AS (
    SELECT h.entity, field_no, coalesce(header[field_no], '') AS column_name,
        fields[field_no] AS cell
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS field_no FROM headers) h
    LEFT JOIN split_records r
        ON r.entity = h.entity AND record_no <> 0 AND len(fields) = len(header)
),
judged AS (
    SELECT *, CASE WHEN cell IS NOT NULL
        THEN try_cast(cell[1:10] AS DATE) IS NOT NULL AND cell >= '0001' END AS is_real_day
    FROM cells
)
SELECT entity, field_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and(is_real_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(is_real_day AND regexp_full_match(cell,
                '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_values
FROM judged
GROUP BY entity, field_no, column_name
