-- uses: patient_summary
SELECT subject_id, hypoxemia_rate, median(hypoxemia_rate) OVER () AS cohort_median,
       coalesce(hypoxemia_rate > cohort_median, false) AS high_risk
FROM patient_summary
