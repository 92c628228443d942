-- uses: patient_summary
SELECT subject_id, monitoring_hours, monitoring_hours / 24 AS icu_los, spo2_mean, spo2_std, respiratory_rate_mean,
       heart_rate_mean, hypoxemia_rate, CASE WHEN isfinite(age) THEN age END AS age, gender, outcome
FROM patient_summary LEFT JOIN patients USING (subject_id)
