-- The first line of each CSV file.
SELECT file_name, min(line_no) AS header_line, string_split(arg_min(line_text, line_no), ',') AS names
FROM vitals_csv_lines
GROUP BY file_name
