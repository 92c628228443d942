-- uses: vitals_drop_upsert
SELECT subject_id, row_number() OVER (ORDER BY bool_and(origin = 'inserted'), subject_id) AS patient_key,
       bool_and(origin = 'inserted') AS is_new, max(minutes) / 60 AS monitoring_hours, avg(spo2) AS spo2_mean,
       6000 * count(*) FILTER (spo2 < 90) / nullif(max(minutes), 0) AS hypoxemia_rate,
       CASE WHEN hypoxemia_rate <= 10 THEN 'Low' WHEN hypoxemia_rate <= 30 THEN 'Moderate'
            WHEN hypoxemia_rate <= 100 THEN 'High' END AS risk_category
FROM vitals_drop_upsert
GROUP BY subject_id
