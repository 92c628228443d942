-- Every comparison of survivors with non-survivors: per period and vital, and over the whole stay.
-- The p-value is the incomplete beta function, summed as its power series from the side that converges quickly.
-- uses: clean_readings, dim_time
WITH means AS (
    SELECT subject_id, period, vital, avg(value) AS value
    FROM (SELECT * FROM clean_readings JOIN dim_time ON hour = hour_key)
    UNPIVOT (value FOR vital IN (spo2, respiratory_rate, heart_rate))
    GROUP BY subject_id, period, vital
    UNION ALL SELECT subject_id, 'Whole stay', 'spo2', avg(spo2) FROM clean_readings GROUP BY subject_id
), arms AS (
    SELECT period, vital,
           count(*) FILTER (outcome = 'Survived') AS survived_patients,
           count(value) FILTER (outcome = 'Survived') AS survived_n,
           avg(value) FILTER (outcome = 'Survived') AS survived_mean,
           stddev_samp(value) FILTER (outcome = 'Survived') AS survived_sd,
           count(*) FILTER (outcome = 'Died') AS died_patients,
           count(value) FILTER (outcome = 'Died') AS died_n,
           avg(value) FILTER (outcome = 'Died') AS died_mean,
           stddev_samp(value) FILTER (outcome = 'Died') AS died_sd
    FROM means JOIN patients USING (subject_id)
    GROUP BY period, vital
), tested AS (
    SELECT *, survived_mean - died_mean AS difference, survived_n + died_n - 2 AS freedom,
           difference / nullif(sqrt(((survived_n - 1) * survived_sd ** 2 + (died_n - 1) * died_sd ** 2) / freedom
                                    * (1 / survived_n + 1 / died_n)), 0) AS t_statistic,
           difference / nullif(sqrt(((survived_patients - 1) * survived_sd ** 2 + (died_patients - 1) * died_sd ** 2)
                                    / (survived_patients + died_patients - 2)), 0) AS cohens_d
    FROM arms
), series AS (
    SELECT period, vital, abs(t_statistic) > 4 AS is_tail,
           if(is_tail, freedom / 2, 0.5) AS a, if(is_tail, 0.5, freedom / 2) AS b,
           greatest(if(is_tail, freedom, t_statistic ** 2) / (freedom + t_statistic ** 2), 1e-300) AS x,
           unnest(range(500 + 3 * freedom)) AS k
    FROM tested
    WHERE t_statistic IS NOT NULL
), areas AS (
    SELECT period, vital, is_tail,
           sum(exp((a + k) * ln(x) + b * ln(1 - x) + lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b))) AS area
    FROM series
    GROUP BY period, vital, is_tail
)
SELECT *, CASE WHEN NOT is_tail THEN 1 - area WHEN area < 1e-300 THEN 0 ELSE area END AS p_value
FROM tested LEFT JOIN areas USING (period, vital)
