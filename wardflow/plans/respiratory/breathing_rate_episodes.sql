-- Unbroken runs of five minutes or more of fast or of slow breathing.
-- uses: clean_readings
WITH abnormal AS (
    SELECT DISTINCT subject_id, record_name, minutes, respiratory_rate,
           if(respiratory_rate > 24, 'tachypnea', 'bradypnea') AS kind
    FROM clean_readings
    WHERE respiratory_rate > 0 AND respiratory_rate NOT BETWEEN 12 AND 24
), runs AS (
    SELECT *, minutes - row_number() OVER (PARTITION BY subject_id, record_name, kind ORDER BY minutes) AS run
    FROM abnormal
)
SELECT subject_id, record_name, kind, min(minutes) AS start_minute, max(minutes) AS end_minute,
       count(*) AS duration_minutes, min(respiratory_rate) AS respiratory_rate_min,
       max(respiratory_rate) AS respiratory_rate_max, avg(respiratory_rate) AS respiratory_rate_mean
FROM runs
GROUP BY subject_id, record_name, kind, run
HAVING duration_minutes >= 5
