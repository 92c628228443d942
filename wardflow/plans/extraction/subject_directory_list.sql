SELECT subject_id, row_number() OVER (ORDER BY subject_id) AS subject_no,
       count(*) AS header_files, count(*) FILTER (ends_with(path, 'n.hea')) AS numerics_records
FROM (SELECT path, split_part(path, '/', 2) AS subject_id FROM record_headers)
GROUP BY subject_id
