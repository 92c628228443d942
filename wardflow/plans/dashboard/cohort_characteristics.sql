-- uses: dashboard_patients_load
SELECT count(*) AS patients, avg(age) AS age_mean, stddev_samp(age) AS age_std,
       avg(icu_los) AS los_mean, stddev_samp(icu_los) AS los_std,
       100 * count(*) FILTER (gender = 'M') / nullif(count(*), 0) AS male_pct,
       100 * count(*) FILTER (outcome = 'Died') / nullif(count(*), 0) AS mortality_pct
FROM dashboard_patients_load
