-- uses: sliced_readings, sliced_patients
WITH of_facts AS (
    SELECT risk_category, invasive,
           count(subject_id) AS fact_rows, avg(spo2) AS average_spo2, avg(heart_rate) AS mean_heart_rate,
           100 * count(*) FILTER (spo2 < 90) / nullif(fact_rows, 0) AS hypoxemia_rate_pct,
           100 * count(*) FILTER (respiratory_rate > 24) / nullif(fact_rows, 0) AS tachypnea_rate_pct,
           count(*) FILTER (spo2 < 92) AS spo2_below_target, count(DISTINCT subject_id) AS patient_count
    FROM sliced_readings
    GROUP BY risk_category, invasive
), of_patients AS (
    SELECT risk_category, invasive, sum(monitoring_hours) AS total_monitoring_hours,
           count(*) FILTER (risk_category = 'High') AS high_risk_patient_count
    FROM sliced_patients
    GROUP BY risk_category, invasive
)
SELECT * FROM of_facts JOIN of_patients USING (risk_category, invasive)
