-- The facts as a rebuild from the merged readings would give them, under the stable patient keys.
-- uses: vitals_drop_upsert, dim_patient_refresh
SELECT subject_id, record_name, minutes, patient_key, round_even(minutes / 60, 0)::INT AS hour_key,
       if(spo2 < 70 OR spo2 > 100, 2, 1) AS quality_key, heart_rate, respiratory_rate, spo2,
       if(count(spo2) OVER subject > 0, coalesce(spo2 < 90, false)::INT, NULL) AS hypoxemia,
       if(count(respiratory_rate) OVER subject > 0, coalesce(respiratory_rate > 24, false)::INT, NULL) AS tachypnea,
       list_stddev_samp(list(spo2) OVER last_ten) AS spo2_variability, risk_category,
       if(hour_key % 24 BETWEEN 7 AND 18, 'Day', 'Night') AS shift, hour_key // 24 + 1 AS day_of_stay
FROM vitals_drop_upsert JOIN dim_patient_refresh USING (subject_id)
WINDOW subject AS (PARTITION BY subject_id),
       last_ten AS (PARTITION BY subject_id ORDER BY record_name, minutes ROWS 9 PRECEDING)
