-- uses: subject_directory_list, etl_patient_summary, extracted_quality
WITH run AS (
    SELECT *, (SELECT count(*) FROM subject_directory_list) AS folders,
           (SELECT count(*) FROM etl_patient_summary) AS subjects
    FROM extracted_quality
), steps (step, status, details) AS (
    SELECT 'source_validation', 'PASS', folders || ' patient directories' FROM run WHERE folders > 0
    UNION ALL SELECT 'source_validation', 'FAIL', NULL FROM run WHERE folders = 0
    UNION ALL SELECT 'etl', 'SKIP', 'Using existing processed data' FROM run WHERE folders = 0
    UNION ALL SELECT 'quality', 'FAIL', 'No processed data found' FROM run WHERE folders = 0
    UNION ALL SELECT 'etl', 'FAIL', 'No data extracted' FROM run WHERE folders > 0 AND total_rows = 0
    UNION ALL SELECT 'etl', 'PASS', format('{:,} measurements, {} patients', total_rows, subjects)
    FROM run WHERE total_rows > 0
    UNION ALL SELECT 'quality', status, details FROM run WHERE total_rows > 0
    UNION ALL SELECT 'powerbi_export', 'PASS', NULL FROM run WHERE total_rows > 0
)
SELECT *, if(bool_or(status = 'FAIL') OVER (), 'FAILED', 'SUCCESS') AS overall FROM steps
