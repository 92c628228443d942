-- uses: clean_readings
SELECT (row_number() OVER (ORDER BY subject_id, record_name, minutes))::INT AS row_no,
       subject_id, record_name, minutes, minutes / 60 AS hours, heart_rate, respiratory_rate, spo2,
       CASE WHEN respiratory_rate > 45 THEN 'Suspicious'
            WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range' ELSE 'Valid' END AS quality_flag
FROM clean_readings
QUALIFY row_no <= 10000
