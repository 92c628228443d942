-- The correlation of each ordered pair of patient figures, over the patients that have all six.
-- uses: patient_summary
WITH figures AS (
    SELECT subject_id, variable, value,
           list_position(['spo2_mean', 'spo2_std', 'respiratory_rate_mean', 'heart_rate_mean',
                          'hypoxemia_rate', 'monitoring_hours'], variable) AS place
    FROM patient_summary UNPIVOT (value FOR variable IN (
        spo2_mean, spo2_std, respiratory_rate_mean, heart_rate_mean, hypoxemia_rate, monitoring_hours))
    QUALIFY count(*) OVER (PARTITION BY subject_id) = 6
)
SELECT a.variable AS variable_1, b.variable AS variable_2, a.place AS place_1, b.place AS place_2, count(*) AS patients,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM figures a JOIN figures b USING (subject_id)
GROUP BY a.variable, b.variable, a.place, b.place
