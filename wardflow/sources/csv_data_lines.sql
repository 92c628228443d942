-- Every non-empty line after a header. The five number fields are listed as text and as numbers.
-- uses: csv_headers
WITH split AS (
    SELECT file_name, line_no, names, string_split(line_text, ',') AS fields
    FROM vitals_csv_lines JOIN csv_headers USING (file_name)
    WHERE line_no > header_line AND line_text <> ''
), picked AS (
    SELECT *, len(fields) <> len(names) AS is_malformed,
           list_transform(['hours', 'minutes', 'heart_rate', 'respiratory_rate', 'spo2'],
                          lambda name: nullif(fields[list_position(names, name)], '')) AS texts
    FROM split
), typed AS (
    SELECT *, list_transform(texts, lambda t: CASE
                  WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(try_cast(trim(t) AS DOUBLE)) THEN try_cast(trim(t) AS DOUBLE) END) AS numbers
    FROM picked
)
SELECT *, NOT is_malformed AND list_count(texts) > list_count(numbers) AS is_unparsable
FROM typed
