-- uses: clean_readings
WITH correlated AS (
    SELECT subject_id, count(*) AS readings,
           if(min(spo2) < max(spo2) AND min(rr) < max(rr), corr(spo2, rr), NULL) AS spo2_rr,
           if(min(spo2) < max(spo2) AND min(hr) < max(hr), corr(spo2, hr), NULL) AS spo2_hr,
           if(min(rr) < max(rr) AND min(hr) < max(hr), corr(rr, hr), NULL) AS rr_hr
    FROM (SELECT subject_id, spo2, respiratory_rate AS rr, heart_rate AS hr FROM clean_readings)
    WHERE spo2 > 0 AND rr > 0 AND hr > 0
    GROUP BY subject_id
)
SELECT subject_id, readings, if(abs(spo2_rr) < 1e-9, 0, spo2_rr) AS spo2_rr,
       if(abs(spo2_hr) < 1e-9, 0, spo2_hr) AS spo2_hr, if(abs(rr_hr) < 1e-9, 0, rr_hr) AS rr_hr
FROM correlated
