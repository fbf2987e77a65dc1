SELECT record_id, entity, file_name, record_no, reason, column_name
FROM checked_records
WHERE reason IS NOT NULL
