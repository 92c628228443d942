-- uses: sliced_readings, sliced_patients
WITH of_facts AS (
    SELECT coalesce(r.risk_category, 'All') AS risk_category, coalesce(r.shift, 'All') AS shift,
           coalesce(r.period, 'All') AS period, coalesce(r.quality_flag, 'All') AS quality_flag,
           count(subject_id) AS fact_rows, avg(spo2) AS average_spo2, avg(heart_rate) AS mean_heart_rate,
           100 * count(*) FILTER (spo2 < 90) / nullif(fact_rows, 0) AS hypoxemia_rate_pct,
           100 * count(*) FILTER (respiratory_rate > 24) / nullif(fact_rows, 0) AS tachypnea_rate_pct,
           count(*) FILTER (spo2 < 92) AS spo2_below_target, count(DISTINCT subject_id) AS patient_count
    FROM sliced_readings r
    GROUP BY CUBE (r.risk_category, r.shift, r.period, r.quality_flag)
), of_patients AS (
    SELECT slice AS risk_category, sum(monitoring_hours) AS total_monitoring_hours,
           count(*) FILTER (p.risk_category = 'High') AS high_risk_patient_count
    FROM (SELECT *, unnest([risk_category, 'All']) AS slice FROM sliced_patients) p
    GROUP BY slice
)
SELECT * FROM of_facts JOIN of_patients USING (risk_category) WHERE fact_rows > 0
