SELECT entity, delivered_on, count(*) - count(reason) AS loaded_rows, count(reason) AS faulty_rows
FROM checked_records
GROUP BY ALL
