-- uses: patient_summary
SELECT count(*) AS patients, (SELECT count(*) FROM vital_readings) AS measurements,
       (SELECT count(*) FROM vital_readings) / nullif(count(*), 0) AS measurements_per_patient,
       avg(monitoring_hours) AS avg_monitoring_hours, coalesce(sum(monitoring_hours), 0) AS total_monitoring_hours,
       avg(hypoxemia_rate) AS avg_hypoxemia_rate,
       CASE WHEN avg_hypoxemia_rate > 50 THEN 'darkred' WHEN avg_hypoxemia_rate > 20 THEN 'orange'
            WHEN avg_hypoxemia_rate <= 20 THEN 'green' END AS burden_band
FROM patient_summary
