-- uses: clean_readings
SELECT avg(spo2) AS spo2_mean, avg(respiratory_rate) AS respiratory_rate_mean, avg(heart_rate) AS heart_rate_mean,
       spo2_mean - 92 AS spo2_vs_target, spo2_mean >= 92 AS target_met,
       100 * count(*) FILTER (spo2 < 90) / nullif(count(*), 0) AS hypoxemia_pct
FROM clean_readings
