-- uses: feed_to_wide
SELECT subject_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS ticks,
       avg(spo2) AS spo2_mean, min(spo2) AS spo2_min, avg(respiratory_rate) AS rr_mean, max(respiratory_rate) AS rr_max,
       avg(heart_rate) AS hr_mean, max(heart_rate) AS hr_max, count(*) FILTER (spo2 < 90) AS hypoxemia_minutes
FROM feed_to_wide
GROUP BY subject_id, hour_start
