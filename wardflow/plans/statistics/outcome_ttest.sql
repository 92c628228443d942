-- uses: outcome_tests
SELECT survived_patients, survived_n, survived_mean, survived_sd, died_patients, died_n, died_mean, died_sd,
       difference, t_statistic, p_value, cohens_d,
       CASE WHEN abs(cohens_d) < 0.5 THEN 'Small' WHEN abs(cohens_d) < 0.8 THEN 'Medium'
            WHEN abs(cohens_d) >= 0.8 THEN 'Large' END AS effect,
       p_value < 0.05 AS significant
FROM outcome_tests
WHERE period = 'Whole stay' AND survived_patients > 0 AND died_patients > 0
