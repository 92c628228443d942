-- uses: patient_summary
SELECT subject_id, row_number() OVER (ORDER BY subject_id) AS patient_key, ventilation_type, monitoring_hours,
       CASE WHEN hypoxemia_rate <= 10 THEN 'Low' WHEN hypoxemia_rate <= 30 THEN 'Moderate'
            WHEN hypoxemia_rate <= 100 THEN 'High' END AS risk_category,
       spo2_mean, hypoxemia_rate
FROM patient_summary
