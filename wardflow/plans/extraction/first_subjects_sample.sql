-- uses: subject_directory_list, etl_vitals
SELECT subject_id, subject_no::INT AS subject_no, count(minutes) AS measurements,
       count(*) FILTER (spo2 < 90) AS hypoxemia_sum, max(hours) AS monitoring_hours, avg(spo2) AS spo2_mean
FROM subject_directory_list LEFT JOIN etl_vitals USING (subject_id)
WHERE subject_no <= 50
GROUP BY subject_id, subject_no
