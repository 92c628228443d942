-- uses: file_headers
WITH sizes AS (SELECT path AS signal_path, length(hex(content)) // 2 AS bytes FROM record_files)
SELECT path, split_part(path, '/', 2) AS subject_id, ends_with(path, 'n.hea') AS is_numerics,
       CASE WHEN n_signals IS NULL THEN 'bad_header'
            WHEN format NOT IN (16, 80) THEN 'unknown_format'
            WHEN bytes IS NULL THEN 'no_signal_file'
            WHEN bytes < n_signals::HUGEINT * n_samples * if(format = 16, 2, 1) THEN 'short_signal_file'
            ELSE 'ok' END AS status,
       n_signals, frequency, n_samples, list_transform(signals, lambda s: s.channel) AS sig_names
FROM record_files LEFT JOIN file_headers USING (path) LEFT JOIN sizes USING (signal_path)
WHERE ends_with(path, '.hea')
