-- uses: clean_readings
SELECT 'fact_vitals' AS table_name, 'Fact' AS table_type, count(*) AS row_count, 3 AS relationships FROM clean_readings
UNION ALL SELECT 'dim_patient', 'Dimension', count(DISTINCT subject_id), 0 FROM clean_readings
UNION ALL SELECT 'dim_time', 'Dimension', coalesce(max(hour) + 1, 0), 0 FROM clean_readings
UNION ALL SELECT 'dim_quality', 'Dimension', 3, 0
UNION ALL SELECT 'agg_hourly_vitals', NULL, count(DISTINCT (subject_id, hour)), 0 FROM clean_readings
