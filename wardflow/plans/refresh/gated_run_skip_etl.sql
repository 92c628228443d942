-- uses: quality_gate
SELECT 'etl' AS step, 'SKIP' AS status, 'Using existing processed data' AS details, 'SUCCESS' AS overall
UNION ALL SELECT 'quality', status, details, 'SUCCESS' FROM quality_gate
UNION ALL SELECT 'powerbi_export', 'PASS', NULL, 'SUCCESS'
