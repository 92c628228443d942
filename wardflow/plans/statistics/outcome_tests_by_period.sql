-- uses: outcome_tests
SELECT period, vital, coalesce(survived_n, 0) AS survived_n, coalesce(died_n, 0) AS died_n,
       difference, t_statistic, p_value, cohens_d
FROM (
    SELECT period, unnest(['spo2', 'respiratory_rate', 'heart_rate']) AS vital
    FROM (VALUES ('First 24h'), ('24-48h'), ('48-72h')) AS periods (period)
) LEFT JOIN outcome_tests USING (period, vital)
