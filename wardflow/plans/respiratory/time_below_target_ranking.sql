-- uses: clean_readings
SELECT subject_id, count(*) AS measured_minutes, count(*) FILTER (spo2 < 92) AS below_target_minutes,
       100 * below_target_minutes / measured_minutes AS below_target_pct,
       rank() OVER (ORDER BY below_target_minutes DESC) AS burden_rank
FROM clean_readings
WHERE spo2 IS NOT NULL
GROUP BY subject_id
