-- uses: record_values
WITH kept AS (SELECT * FROM record_values WHERE sample_no <= 4320),
chosen AS (
    SELECT standard_name, arg_min(value, list_position(source_names, channel)) AS value
    FROM kept JOIN (SELECT *, unnest(source_names) AS channel FROM channel_config) USING (channel)
    WHERE value IS NOT NULL
    GROUP BY standard_name, record_id, sample_no
), counted AS (
    SELECT standard_name, coalesce(min_valid, max_valid) IS NULL AS has_no_limit,
           (SELECT count(DISTINCT (record_id, sample_no)) FROM kept) AS total, count(value) AS filled,
           count(*) FILTER (value < min_valid OR value > max_valid) AS out_of_range
    FROM channel_config LEFT JOIN chosen USING (standard_name)
    GROUP BY standard_name, min_valid, max_valid
)
SELECT standard_name, total, filled, 100 * filled / nullif(total, 0) AS completeness_pct, out_of_range,
       CASE WHEN has_no_limit THEN 'SKIP'
            WHEN 100 * filled < 95 * total OR 100 * out_of_range > 5 * filled THEN 'WARN' ELSE 'PASS' END AS status
FROM counted
