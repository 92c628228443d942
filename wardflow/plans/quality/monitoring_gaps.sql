-- Stretches of 15 minutes or more without a measured SpO2, between a record's first row and its last.
-- uses: clean_readings
WITH marks AS (
    SELECT subject_id, record_name, minutes, true AS is_measured FROM clean_readings WHERE spo2 > 0
    UNION
    SELECT subject_id, record_name, unnest([min(minutes) - 1, max(minutes) + 1]), false
    FROM clean_readings
    GROUP BY subject_id, record_name
), steps AS (
    SELECT *, lag(minutes) OVER in_order AS paused, lag(is_measured) OVER in_order AS was_measured
    FROM marks
    WINDOW in_order AS (PARTITION BY subject_id, record_name ORDER BY minutes)
)
SELECT subject_id, record_name, paused + 1 AS start_minute, minutes - 1 AS end_minute,
       minutes - paused - 1 AS duration_minutes,
       if(was_measured, if(is_measured, 'inner', 'closing'), if(is_measured, 'opening', 'whole_record')) AS kind
FROM steps
WHERE duration_minutes >= 15
