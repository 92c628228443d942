-- uses: dashboard_vitals_load
WITH compared AS (
    SELECT *, hours < lag(hours) OVER (PARTITION BY file_name, subject_id, record_name ORDER BY line_no) AS is_backward
    FROM dashboard_vitals_load
    WHERE subject_id IS NOT NULL AND record_name IS NOT NULL AND hours IS NOT NULL
)
SELECT file_name, subject_id, record_name, count(*) AS readings, count(*) FILTER (is_backward) AS backward_steps,
       min(line_no) FILTER (is_backward) AS first_bad_line, backward_steps = 0 AS is_monotonic
FROM compared
GROUP BY file_name, subject_id, record_name
