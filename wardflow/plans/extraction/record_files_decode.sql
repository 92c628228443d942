-- uses: file_headers, record_header_catalog
WITH records AS (
    SELECT h.*, regexp_extract_all(hex(f.content), if(h.format = 16, '....', '..')) AS words
    FROM file_headers h JOIN record_files f ON f.path = h.signal_path
    WHERE h.path IN (SELECT path FROM record_header_catalog WHERE is_numerics AND status = 'ok')
), cells AS (
    SELECT path, n_signals, n_samples, format, signals, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM records
), stored AS (
    SELECT *, signals[place % n_signals + 1] AS signal, ('0x' || word[3:4] || word[1:2])::INT AS unsigned
    FROM cells
    WHERE place // n_signals < n_samples
)
SELECT split_part(path, '/', 2) AS subject_id, regexp_replace(split_part(path, '/', 3), '\.hea$', '') AS record_name,
       place // n_signals AS sample_no, (place % n_signals)::INT AS channel_no, signal.channel AS channel,
       (CASE WHEN format = 80 THEN nullif(unsigned - 128, -128)
             ELSE nullif(if(unsigned >= 32768, unsigned - 65536, unsigned), -32768) END
        - signal.baseline) / signal.gain AS reading
FROM stored
