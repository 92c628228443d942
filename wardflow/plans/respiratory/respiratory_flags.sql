-- uses: clean_readings
SELECT DISTINCT subject_id, record_name, minutes,
       if(count(spo2) OVER subject > 0, coalesce(spo2 < 90, false)::INT, NULL) AS hypoxemia,
       if(count(respiratory_rate) OVER subject > 0, coalesce(respiratory_rate > 24, false)::INT, NULL) AS tachypnea,
       if(count(respiratory_rate) OVER subject > 0, coalesce(respiratory_rate < 12, false)::INT, NULL) AS bradypnea
FROM clean_readings
WINDOW subject AS (PARTITION BY subject_id)
