-- uses: csv_headers, csv_data_lines, dashboard_vitals_load
SELECT file_name,
       list_filter(['subject_id', 'record_name', 'hours', 'minutes', 'heart_rate', 'respiratory_rate', 'spo2'],
                   lambda name: NOT list_contains(h.names, name)) AS missing_columns,
       count(line_no) AS data_lines,
       count(*) FILTER (is_malformed) AS malformed_lines,
       count(*) FILTER (NOT is_malformed AND subject_id IS NULL) AS missing_subjects,
       count(*) FILTER (is_unparsable) AS unparsable_lines,
       count(*) FILTER (spo2 NOT BETWEEN 70 AND 100) AS spo2_out_of_range,
       count(*) FILTER (respiratory_rate NOT BETWEEN 5 AND 50) AS rr_out_of_range,
       count(*) FILTER (heart_rate NOT BETWEEN 30 AND 200) AS hr_out_of_range,
       len(missing_columns) + malformed_lines + missing_subjects + unparsable_lines
           + spo2_out_of_range + rr_out_of_range + hr_out_of_range = 0 AS passed
FROM csv_headers h
LEFT JOIN csv_data_lines USING (file_name)
LEFT JOIN dashboard_vitals_load USING (file_name, line_no)
GROUP BY file_name, h.names
