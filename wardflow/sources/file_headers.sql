-- The header files that follow the layout, with their fields.
WITH split AS (
    SELECT path,
           list_transform(
               list_filter(string_split(replace(try(decode(content)), chr(13) || chr(10), chr(10)), chr(10)),
                           lambda line: line <> '' AND NOT starts_with(line, '#')),
               lambda line: string_split(line, ' ')) AS lines
    FROM record_files
    WHERE ends_with(path, '.hea')
), parsed AS (
    SELECT path, lines[1] AS first_line,
           try_cast(lines[1][2] AS INT) AS n_signals,
           try_cast(lines[1][3] AS DOUBLE) AS frequency,
           try_cast(lines[1][4] AS BIGINT) AS n_samples,
           list_transform(lines[2:], lambda f: {
               file: f[1],
               format: try_cast(f[2] AS DOUBLE),
               gain: try_cast(regexp_extract(f[3], '^([-+.0-9eE]+)(\([-+]?[0-9]+\))?/', 1) AS DOUBLE),
               baseline: coalesce(try_cast(regexp_extract(f[3], '^[^(/]*\(([^)]*)\)', 1) AS DOUBLE),
                                  try_cast(f[5] AS DOUBLE)),
               channel: array_to_string(f[9:], ' '),
               has_integers: regexp_full_match(array_to_string(f[2:2] || f[4:8], ' ') || ' ', '([-+]?[0-9]+ ){6}')
           }) AS signals
    FROM split
)
SELECT path, n_signals, frequency, n_samples, signals, signals[1].format AS format,
       regexp_extract(path, '^.*/') || signals[1].file AS signal_path
FROM parsed
WHERE first_line[1] <> '' AND regexp_full_match(first_line[2] || ' ' || first_line[4], '\+?[0-9]+ \+?[0-9]+')
  AND regexp_full_match(first_line[3], '[-+.0-9eE]+') AND frequency IS NOT NULL
  AND n_signals > 0 AND n_samples > 0 AND len(signals) = n_signals
  AND n_signals = len(list_filter(signals, lambda s:
      s.has_integers AND s.gain <> 0 AND s.channel <> '' AND s.file <> ''
      AND s.file = signals[1].file AND s.format = signals[1].format))
