-- uses: vitals_drop_upsert
SELECT subject_id, round_even(minutes / 60, 0)::INT AS hour,
       avg(spo2) AS spo2_mean, list_stddev_samp(list(spo2)) AS spo2_std, min(spo2) AS spo2_min, max(spo2) AS spo2_max,
       avg(respiratory_rate) AS rr_mean, max(respiratory_rate) AS rr_max,
       avg(heart_rate) AS hr_mean, max(heart_rate) AS hr_max,
       count(*) FILTER (spo2 < 90) AS hypoxemia_minutes, bool_or(origin <> 'kept') AS refreshed
FROM vitals_drop_upsert
GROUP BY subject_id, hour
