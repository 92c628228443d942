-- uses: patient_summary
SELECT subject_id, spo2_mean, hypoxemia_rate,
       row_number() OVER (ORDER BY round(spo2_mean, 8) NULLS LAST, subject_id) AS spo2_place,
       row_number() OVER (ORDER BY round(hypoxemia_rate, 8) DESC NULLS LAST, subject_id) AS burden_place
FROM patient_summary
