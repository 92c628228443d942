-- uses: clean_run_steps
WITH pieces AS (
    SELECT run_id, ts, unnest(string_split(details, '; ')) AS piece
    FROM clean_run_steps
    WHERE step = 'quality' AND status = 'WARN'
), wordings (issue, pattern) AS (
    VALUES ('spo2_completeness', 'spo2 completeness ([0-9]+(\.[0-9]+)?)% < target'),
           ('respiratory_rate_completeness', 'respiratory_rate completeness ([0-9]+(\.[0-9]+)?)% < target'),
           ('heart_rate_completeness', 'heart_rate completeness ([0-9]+(\.[0-9]+)?)% < target'),
           ('spo2_range', 'SpO2 out-of-range ([0-9]+(\.[0-9]+)?)%'),
           ('duplicates', '([0-9]+(\.[0-9]+)?) duplicate records')
), matched AS (
    SELECT run_id, date_trunc('month', ts)::DATE AS month, coalesce(issue, 'other') AS issue,
           try_cast(regexp_extract(piece, pattern, 1) AS DOUBLE) AS figure
    FROM pieces LEFT JOIN wordings ON regexp_full_match(piece, pattern)
)
SELECT month, issue, count(*) AS mentions, count(DISTINCT run_id) AS runs,
       min(figure) AS least_value, max(figure) AS greatest_value
FROM matched
GROUP BY month, issue
