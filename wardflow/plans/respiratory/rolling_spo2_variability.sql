-- uses: clean_readings
SELECT *, list_stddev_samp(list(spo2) OVER last_ten) AS spo2_variability
FROM (SELECT DISTINCT subject_id, record_name, minutes, spo2 FROM clean_readings)
WINDOW last_ten AS (PARTITION BY subject_id ORDER BY record_name, minutes ROWS 9 PRECEDING)
