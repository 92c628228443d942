-- uses: csv_data_lines, dashboard_vitals_load, time_order_check
WITH checks (check_name, issues) AS (
    SELECT 'spo2_range', count(*) FROM dashboard_vitals_load WHERE spo2 NOT BETWEEN 70 AND 100
    UNION ALL SELECT 'rr_range', count(*) FROM dashboard_vitals_load WHERE respiratory_rate NOT BETWEEN 5 AND 50
    UNION ALL SELECT 'hr_range', count(*) FROM dashboard_vitals_load WHERE heart_rate NOT BETWEEN 30 AND 200
    UNION ALL SELECT 'temporal_consistency', coalesce(sum(backward_steps), 0)::BIGINT FROM time_order_check
    UNION ALL SELECT 'duplicate_records', count(*)
    FROM (SELECT * FROM dashboard_vitals_load QUALIFY count(*) OVER (PARTITION BY subject_id, hours, minutes) > 1)
    UNION ALL SELECT 'data_format', count(*) FROM csv_data_lines WHERE is_malformed OR is_unparsable
)
SELECT *, if(issues = 0, 'Passed', 'Failed') AS status FROM checks
