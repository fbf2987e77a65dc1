WITH compared AS (
    SELECT *, [
        names[i] FOR i IN range(1, len(fields) + 1) IF NOT CASE types[i]
            WHEN 'BIGINT' THEN regexp_full_match(fields[i], '-?\d+')
                AND try_cast(fields[i] AS BIGINT) IS NOT NULL
            WHEN 'DOUBLE' THEN regexp_full_match(fields[i], '-?\d+(\.\d+)?')
            WHEN 'DATE' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d') AND fields[i] >= '0001'
                AND try_cast(fields[i] AS DATE) IS NOT NULL
        END AND fields[i] IS NOT NULL
    ] AS bad_columns
    FROM split_records
    LEFT JOIN declared_columns USING (entity)
    WHERE record_no <> 0
)
SELECT record_id, entity, file_name, delivered_on, record_no, fields,
    CASE
        WHEN types IS NULL THEN 'unknown_entity'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) <> len(types) THEN 'field_count'
        WHEN len(bad_columns) > 0 THEN 'bad_value'
    END AS reason,
    CASE WHEN reason = 'bad_value' THEN bad_columns[1] END AS column_name
FROM compared
