-- uses: dashboard_patients_load
WITH members AS (
    SELECT *, 'All' AS cohort FROM dashboard_patients_load
    UNION ALL SELECT *, outcome FROM dashboard_patients_load WHERE outcome IN ('Survived', 'Died')
)
SELECT metric, cohort, count(*) AS patients, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM members UNPIVOT (value FOR metric IN (spo2_mean, respiratory_rate_mean, hypoxemia_rate))
GROUP BY metric, cohort
