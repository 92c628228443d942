-- uses: csv_data_lines
SELECT file_name, line_no,
       nullif(fields[list_position(names, 'subject_id')], '') AS subject_id,
       nullif(fields[list_position(names, 'record_name')], '') AS record_name,
       numbers[1] AS hours, numbers[2] AS minutes,
       numbers[3] AS heart_rate, numbers[4] AS respiratory_rate, numbers[5] AS spo2,
       CASE WHEN list_contains(names, 'quality_flag') THEN nullif(fields[list_position(names, 'quality_flag')], '')
            WHEN respiratory_rate > 45 THEN 'Suspicious'
            WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range' ELSE 'Valid' END AS quality_flag
FROM csv_data_lines
WHERE NOT is_malformed
