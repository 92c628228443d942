-- uses: clean_feed, channel_mapping
SELECT DISTINCT message_id, subject_id, record_name, measured_at, channel, standard_name, reading
FROM clean_feed LEFT JOIN channel_mapping USING (channel)
WHERE measured_at IS NOT NULL AND channel IS NOT NULL
