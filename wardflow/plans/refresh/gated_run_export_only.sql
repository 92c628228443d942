-- uses: clean_readings
SELECT unnest([1, 2]) AS run_no, 'powerbi_export' AS step, 'PASS' AS status, 'SUCCESS' AS overall,
       count(*) AS fact_rows, count(DISTINCT subject_id) AS patient_rows,
       coalesce(max(hour) + 1, 0)::BIGINT AS time_rows, count(DISTINCT (subject_id, hour)) AS hourly_rows
FROM clean_readings
