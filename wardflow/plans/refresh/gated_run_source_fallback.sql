-- uses: gated_run_skip_etl
SELECT step, status, details, 'FAILED' AS overall FROM gated_run_skip_etl
UNION ALL SELECT 'source_validation', 'FAIL', NULL, 'FAILED'
