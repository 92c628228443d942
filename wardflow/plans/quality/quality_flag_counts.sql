-- uses: clean_readings
WITH flagged AS (
    SELECT minutes, CASE WHEN respiratory_rate > 45 THEN 'Suspicious'
                         WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range' ELSE 'Valid' END AS quality_flag
    FROM clean_readings
)
SELECT quality_flag, count(minutes) AS records, 100 * records / (SELECT nullif(count(*), 0) FROM flagged) AS pct,
       quality_flag = 'Valid' AS is_valid_for_analysis
FROM (VALUES ('Valid'), ('Out_of_range'), ('Suspicious')) AS flags (quality_flag)
LEFT JOIN flagged USING (quality_flag)
GROUP BY quality_flag
