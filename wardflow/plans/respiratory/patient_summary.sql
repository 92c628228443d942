-- uses: clean_readings, ventilation_classes
SELECT subject_id, ventilation_type, max(minutes) / 60 AS hours_max,
       avg(spo2) AS spo2_mean, list_stddev_samp(list(spo2)) AS spo2_std, min(spo2) AS spo2_min,
       avg(respiratory_rate) AS respiratory_rate_mean,
       list_stddev_samp(list(respiratory_rate)) AS respiratory_rate_std,
       max(respiratory_rate) AS respiratory_rate_max,
       avg(heart_rate) AS heart_rate_mean, list_stddev_samp(list(heart_rate)) AS heart_rate_std,
       count(*) FILTER (spo2 < 90) AS hypoxemia_sum, count(*) FILTER (respiratory_rate > 24) AS tachypnea_sum,
       hours_max AS monitoring_hours, 6000 * hypoxemia_sum / nullif(max(minutes), 0) AS hypoxemia_rate
FROM clean_readings JOIN ventilation_classes USING (subject_id)
GROUP BY subject_id, ventilation_type
