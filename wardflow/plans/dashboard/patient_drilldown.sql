-- uses: clean_readings
SELECT subject_id, row_number() OVER (subject ORDER BY minutes, record_name) AS point_no, record_name,
       minutes / 60 AS hours, spo2, respiratory_rate, heart_rate, coalesce(spo2 < 90, false) AS hypoxemic,
       max(minutes) OVER subject / 60 AS monitoring_hours, avg(spo2) OVER subject AS spo2_mean,
       count(*) FILTER (spo2 < 90) OVER subject AS hypoxemic_events, outcome
FROM clean_readings LEFT JOIN patients USING (subject_id)
WINDOW subject AS (PARTITION BY subject_id)
