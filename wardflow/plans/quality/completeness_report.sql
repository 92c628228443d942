-- uses: clean_readings
WITH counted AS (
    SELECT 'Spo2' AS variable, count(*) AS total_records, count(spo2) AS complete FROM clean_readings
    UNION ALL SELECT 'Respiratory Rate', count(*), count(respiratory_rate) FROM clean_readings
    UNION ALL SELECT 'Heart Rate', count(*), count(heart_rate) FROM clean_readings
)
SELECT *, total_records - complete AS missing, 100 * complete / nullif(total_records, 0) AS completeness_pct,
       CASE WHEN completeness_pct >= 95 THEN 'green' WHEN completeness_pct >= 90 THEN 'orange'
            WHEN completeness_pct < 90 THEN 'red' END AS band
FROM counted
