-- uses: clean_readings
SELECT hour, avg(spo2) AS spo2_mean, list_stddev_samp(list(spo2)) AS spo2_std,
       avg(respiratory_rate) AS rr_mean, list_stddev_samp(list(respiratory_rate)) AS rr_std,
       avg(heart_rate) AS hr_mean, list_stddev_samp(list(heart_rate)) AS hr_std
FROM clean_readings
GROUP BY hour
