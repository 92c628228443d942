-- uses: clean_readings, vitals_drop_upsert
WITH published AS (
    SELECT *, unnest(['before', 'rolled_back']) AS stage FROM clean_readings
    UNION ALL BY NAME SELECT *, 'refreshed' AS stage FROM vitals_drop_upsert
)
SELECT stage, count(minutes) AS total_rows, count(DISTINCT subject_id) AS patients,
       count(*) FILTER (spo2 < 90) AS hypoxemic_rows, avg(spo2) AS spo2_mean,
       if(100 * least(count(spo2), count(respiratory_rate), count(heart_rate)) < 95 * total_rows
          OR 100 * count(*) FILTER (spo2 < 70 OR spo2 > 100) > 5 * count(spo2)
          OR count(DISTINCT (subject_id, minutes)) < total_rows, 'WARN', 'PASS') AS quality_status
FROM (VALUES ('before'), ('refreshed'), ('rolled_back')) AS stages (stage)
LEFT JOIN published USING (stage)
GROUP BY stage
