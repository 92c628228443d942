-- uses: spo2_outlier_points
SELECT count(*) AS readings, avg(spo2) AS spo2_mean, if(min(spo2) = max(spo2), 0, stddev_pop(spo2)) AS spo2_std,
       count(*) FILTER (is_outlier) AS outliers, 100 * outliers / nullif(readings, 0) AS outlier_pct
FROM spo2_outlier_points
