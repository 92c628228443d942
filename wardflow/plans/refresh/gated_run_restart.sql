-- uses: subject_directory_list, extracted_quality
WITH run AS (SELECT *, (SELECT count(*) FROM subject_directory_list) AS folders FROM extracted_quality)
SELECT 1 AS attempt, 'source_validation' AS step, if(folders > 0, 'PASS', 'FAIL') AS status, folders AS row_count
FROM run
UNION ALL SELECT 1, 'etl', if(total_rows > 0, 'PASS', 'FAIL'), total_rows FROM run WHERE folders > 0
UNION ALL SELECT 1, 'etl', 'SKIP', NULL FROM run WHERE folders = 0
UNION ALL SELECT 2, 'etl', 'SKIP', NULL
UNION ALL SELECT 2, 'quality', if(total_rows > 0, status, 'FAIL'), total_rows FROM run
UNION ALL SELECT 2, 'powerbi_export', 'PASS', total_rows FROM run WHERE total_rows > 0
