-- uses: record_values
WITH kept AS (SELECT * FROM record_values WHERE sample_no <= 4320),
chosen AS (
    SELECT standard_name, record_id, sample_no, arg_min(value, list_position(source_names, channel)) AS value
    FROM kept JOIN (SELECT *, unnest(source_names) AS channel FROM channel_config) USING (channel)
    WHERE value IS NOT NULL
    GROUP BY standard_name, record_id, sample_no
), sliced AS (
    SELECT *, unnest(['all', 'patient', 'hour', 'shift', 'day_of_stay', 'period']) AS slicer,
           unnest(['All', subject_id, h::VARCHAR, if(h % 24 BETWEEN 7 AND 18, 'Day', 'Night'), (h // 24 + 1)::VARCHAR,
                   CASE WHEN h < 24 THEN 'First 24h' WHEN h < 48 THEN '24-48h' ELSE '48-72h' END]) AS slice_value
    FROM (SELECT DISTINCT record_id, sample_no, subject_id, round_even(sample_no / 60, 0)::INT AS h FROM kept),
         channel_config
)
SELECT standard_name, slicer, slice_value, count(*) AS fact_rows, count(value) AS readings,
       count(DISTINCT subject_id) FILTER (value IS NOT NULL) AS patients,
       count(*) FILTER (value < min_valid OR value > max_valid) AS out_of_range, avg(value) AS value_mean,
       list_stddev_samp(list(value)) AS value_std, min(value) AS value_min, max(value) AS value_max
FROM sliced LEFT JOIN chosen USING (standard_name, record_id, sample_no)
GROUP BY standard_name, slicer, slice_value
