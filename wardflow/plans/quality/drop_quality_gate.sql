-- uses: clean_drops
WITH counted AS (
    SELECT drop_date, count(*) AS total_rows, count(spo2) AS spo2, count(respiratory_rate) AS rate,
           count(heart_rate) AS pulse,
           count(*) FILTER (spo2 < 70 OR spo2 > 100) AS implausible, count(*) FILTER (sharing > 1) AS duplicate_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY drop_date, subject_id, minutes) AS sharing FROM clean_drops)
    GROUP BY drop_date
), judged AS (
    SELECT *, concat_ws('; ',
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
)
SELECT drop_date, total_rows, 100 * spo2 / nullif(total_rows, 0) AS spo2_pct,
       100 * rate / nullif(total_rows, 0) AS respiratory_rate_pct,
       100 * pulse / nullif(total_rows, 0) AS heart_rate_pct,
       100 * implausible / nullif(spo2, 0) AS out_of_range_pct, duplicate_rows,
       if(issues = '', 'PASS', 'WARN') AS status, if(issues = '', 'All checks passed', issues) AS details
FROM judged
