-- uses: etl_vitals
SELECT subject_id, ventilation_type, max(hours) AS hours_max,
       avg(spo2) AS spo2_mean, list_stddev_samp(list(spo2)) AS spo2_std, min(spo2) AS spo2_min,
       avg(respiratory_rate) AS respiratory_rate_mean,
       list_stddev_samp(list(respiratory_rate)) AS respiratory_rate_std,
       max(respiratory_rate) AS respiratory_rate_max,
       avg(heart_rate) AS heart_rate_mean, list_stddev_samp(list(heart_rate)) AS heart_rate_std,
       count(*) FILTER (hypoxemia = 1) AS hypoxemia_sum, count(*) FILTER (tachypnea = 1) AS tachypnea_sum,
       max(hours) AS monitoring_hours, 100 * hypoxemia_sum / nullif(max(hours), 0) AS hypoxemia_rate
FROM etl_vitals
GROUP BY subject_id, ventilation_type
