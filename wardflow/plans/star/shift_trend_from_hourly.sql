-- uses: agg_hourly_vitals, dim_time
SELECT day_of_stay, shift, count(*) AS patient_hours, count(DISTINCT subject_id) AS patients,
       avg(spo2_mean) AS spo2_mean, avg(rr_mean) AS rr_mean, min(spo2_min) AS spo2_min,
       sum(hypoxemia_minutes)::BIGINT AS hypoxemia_minutes, count(*) FILTER (hypoxemia_minutes > 0) AS hypoxemic_hours
FROM agg_hourly_vitals JOIN dim_time ON hour = hour_key
GROUP BY day_of_stay, shift
