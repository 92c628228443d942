-- uses: clean_drops, dim_time
WITH orphans AS (
    SELECT 'dim_patient' AS dimension, subject_id AS value FROM clean_drops ANTI JOIN vital_readings USING (subject_id)
    UNION ALL SELECT 'dim_time', hour::VARCHAR FROM clean_drops ANTI JOIN dim_time ON hour = hour_key
    UNION ALL SELECT 'dim_quality', quality_flag FROM clean_drops
    WHERE quality_flag NOT IN ('Valid', 'Out_of_range', 'Suspicious')
)
SELECT dimension, (SELECT count(*) FROM clean_drops) AS checked_rows,
       count(value) AS orphan_rows, count(DISTINCT value) AS orphan_values,
       CASE WHEN orphan_rows = 0 THEN 'PASS' WHEN dimension = 'dim_quality' THEN 'WARN' ELSE 'FAIL' END AS status
FROM (VALUES ('dim_patient'), ('dim_time'), ('dim_quality')) AS dimensions (dimension)
LEFT JOIN orphans USING (dimension)
GROUP BY dimension
