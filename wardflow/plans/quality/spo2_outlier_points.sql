-- uses: clean_readings
SELECT subject_id, record_name,
       row_number() OVER (PARTITION BY subject_id, record_name ORDER BY minutes) - 1 AS point_no, minutes, spo2,
       if(min(spo2) OVER () < max(spo2) OVER (), abs(spo2 - avg(spo2) OVER ()) / stddev_pop(spo2) OVER (), NULL)
           AS z_score,
       coalesce(z_score > 3, false) AS is_outlier
FROM clean_readings
WHERE spo2 > 0
