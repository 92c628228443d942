-- uses: clean_readings
WITH runs AS (
    SELECT *, minutes - row_number() OVER (PARTITION BY subject_id, record_name ORDER BY minutes) AS run
    FROM (SELECT DISTINCT subject_id, record_name, minutes, spo2 FROM clean_readings WHERE spo2 < 90)
)
SELECT subject_id, record_name, min(minutes) AS start_minute, max(minutes) AS end_minute,
       count(*) AS duration_minutes, min(spo2) AS spo2_min, avg(spo2) AS spo2_mean
FROM runs
GROUP BY subject_id, record_name, run
