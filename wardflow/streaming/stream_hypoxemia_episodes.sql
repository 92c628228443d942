-- uses: timely_saturation
WITH ticks AS (
    SELECT subject_id, record_name, measured_at, min(reading) AS reading,
           measured_at > lag(measured_at) OVER (PARTITION BY subject_id, record_name ORDER BY measured_at)
                         + INTERVAL 90 SECOND AS is_break
    FROM timely_saturation
    WHERE reading < 90
    GROUP BY subject_id, record_name, measured_at
), chained AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY subject_id, record_name ORDER BY measured_at) AS episode
    FROM ticks
)
SELECT subject_id, record_name, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS low_ticks, min(reading) AS spo2_min
FROM chained
GROUP BY subject_id, record_name, episode
