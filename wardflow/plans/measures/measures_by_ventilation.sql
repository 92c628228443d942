-- The measures by invasive or other support and period of stay.
-- uses: sliced_readings, sliced_patients
WITH of_facts AS (
    SELECT invasive, period,
           count(subject_id) AS fact_rows, avg(spo2) AS average_spo2, avg(heart_rate) AS mean_heart_rate,
           100 * count(*) FILTER (spo2 < 90) / fact_rows AS hypoxemia_rate_pct,
           100 * count(*) FILTER (respiratory_rate > 24) / fact_rows AS tachypnea_rate_pct,
           count(*) FILTER (spo2 < 92) AS spo2_below_target, count(DISTINCT subject_id) AS patient_count
    FROM sliced_readings
    GROUP BY invasive, period
), of_patients AS (
    SELECT invasive, sum(monitoring_hours) AS total_monitoring_hours,
           count(*) FILTER (risk_category = 'High') AS high_risk_patient_count
    FROM sliced_patients
    GROUP BY invasive
)
SELECT * FROM of_facts JOIN of_patients USING (invasive)
