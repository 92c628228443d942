-- uses: figure_correlations
SELECT variable_1 AS variable, patients,
       max(correlation) FILTER (variable_2 = 'spo2_mean') AS spo2_mean,
       max(correlation) FILTER (variable_2 = 'spo2_std') AS spo2_std,
       max(correlation) FILTER (variable_2 = 'respiratory_rate_mean') AS respiratory_rate_mean,
       max(correlation) FILTER (variable_2 = 'heart_rate_mean') AS heart_rate_mean,
       max(correlation) FILTER (variable_2 = 'hypoxemia_rate') AS hypoxemia_rate,
       max(correlation) FILTER (variable_2 = 'monitoring_hours') AS monitoring_hours
FROM figure_correlations
GROUP BY variable_1, patients
