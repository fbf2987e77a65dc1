SELECT * EXCLUDE (delivered_on, record_id)
FROM delivered_appearances
