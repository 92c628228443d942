-- uses: dashboard_vitals_load, csv_headers
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id, minutes) AS sharing,
           if(list_contains(names, 'quality_flag'), quality_flag IN ('Out_of_range', 'Suspicious'),
              spo2 < 70 OR spo2 > 100) IS NOT TRUE AS is_valid
    FROM dashboard_vitals_load JOIN csv_headers USING (file_name)
    WHERE subject_id IS NOT NULL AND record_name IS NOT NULL AND hours >= 0 AND minutes >= 0 AND minutes % 1 = 0
), counted AS (
    SELECT count(*) AS total_rows, count(spo2) AS spo2, count(respiratory_rate) AS rate, count(heart_rate) AS pulse,
           count(*) FILTER (spo2 < 70 OR spo2 > 100) AS implausible, count(*) FILTER (sharing > 1) AS duplicate_rows
    FROM kept
), judged AS (
    SELECT total_rows, concat_ws('; ',
        if(100 * spo2 < 95 * total_rows,
           printf('spo2 completeness %.1f%% < target', round_even(1000 * spo2 / total_rows, 0) / 10), NULL),
        if(100 * rate < 95 * total_rows,
           printf('respiratory_rate completeness %.1f%% < target', round_even(1000 * rate / total_rows, 0) / 10), NULL),
        if(100 * pulse < 95 * total_rows,
           printf('heart_rate completeness %.1f%% < target', round_even(1000 * pulse / total_rows, 0) / 10), NULL),
        if(100 * implausible > 5 * spo2,
           printf('SpO2 out-of-range %.1f%%', round_even(1000 * implausible / spo2, 0) / 10), NULL),
        if(duplicate_rows > 0, duplicate_rows || ' duplicate records', NULL)) AS issues
    FROM counted
), subjects AS (
    SELECT subject_id, abs(max(minutes)) / 60 AS monitoring_hours, avg(spo2) AS spo2_mean, count(*) AS fact_rows,
           6000 * count(*) FILTER (spo2 < 90) / nullif(max(minutes), 0) AS rate,
           count(*) FILTER (is_valid) AS valid_rows, count(DISTINCT round_even(hours, 0)::INT) AS hourly_rows
    FROM kept
    GROUP BY subject_id
)
SELECT subject_id, row_number() OVER (ORDER BY subject_id) AS patient_key, monitoring_hours,
       CASE WHEN rate <= 10 THEN 'Low' WHEN rate <= 30 THEN 'Moderate' WHEN rate <= 100 THEN 'High' END
           AS risk_category,
       spo2_mean, fact_rows, valid_rows, hourly_rows, if(issues = '', 'PASS', 'WARN') AS quality_status,
       if(issues = '', 'All checks passed', issues) AS quality_details,
       (SELECT count(*) FROM dashboard_vitals_load) - total_rows AS quarantined_rows, 'SUCCESS' AS overall
FROM subjects, judged
