-- Runs of 30 or more equal measurements of a vital, with no pause of 15 minutes between them.
-- uses: clean_readings
WITH measured AS (
    SELECT DISTINCT subject_id, record_name, vital, minutes, reading AS value
    FROM clean_readings UNPIVOT (reading FOR vital IN (spo2, respiratory_rate, heart_rate))
    WHERE reading > 0
), marked AS (
    SELECT *, value <> lag(value) OVER in_order OR minutes - lag(minutes) OVER in_order > 15 AS is_break
    FROM measured
    WINDOW in_order AS (PARTITION BY subject_id, record_name, vital ORDER BY minutes)
), runs AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY subject_id, record_name, vital ORDER BY minutes) AS run
    FROM marked
)
SELECT subject_id, record_name, vital, value, min(minutes) AS start_minute, max(minutes) AS end_minute,
       count(*) AS measured_minutes
FROM runs
GROUP BY subject_id, record_name, vital, value, run
HAVING measured_minutes >= 30
