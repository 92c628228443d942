-- uses: record_values, channel_mapping
SELECT channel, standard_name, count(DISTINCT record_id) AS records, count(DISTINCT subject_id) AS subjects,
       count(*) AS frames, count(value) AS filled
FROM record_values LEFT JOIN channel_mapping USING (channel)
WHERE channel IS NOT NULL
GROUP BY channel, standard_name
