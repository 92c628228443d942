SELECT subject_id, minutes, count(*) AS row_count, count(DISTINCT record_name) AS records, row_count - records AS copies
FROM vital_readings
GROUP BY subject_id, minutes
HAVING row_count > 1
