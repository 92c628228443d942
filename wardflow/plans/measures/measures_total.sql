-- uses: sliced_readings, sliced_patients
SELECT count(subject_id) AS fact_rows, avg(spo2) AS average_spo2, avg(heart_rate) AS mean_heart_rate,
       100 * count(*) FILTER (spo2 < 90) / nullif(fact_rows, 0) AS hypoxemia_rate_pct,
       100 * count(*) FILTER (respiratory_rate > 24) / nullif(fact_rows, 0) AS tachypnea_rate_pct,
       count(*) FILTER (spo2 < 92) AS spo2_below_target, count(DISTINCT subject_id) AS patient_count,
       (SELECT coalesce(sum(monitoring_hours), 0) FROM sliced_patients) AS total_monitoring_hours,
       (SELECT count(*) FROM sliced_patients WHERE risk_category = 'High') AS high_risk_patient_count
FROM sliced_readings
