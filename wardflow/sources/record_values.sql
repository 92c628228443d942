-- One row per frame of a readable record and distinct channel name, with the first value of that name.
-- uses: readable_records
SELECT DISTINCT record_id, subject_id, record_name, sample_no, channel, CASE WHEN isfinite(raw) THEN raw END AS value
FROM (
    SELECT *, samples[list_position(sig_names, channel)] AS raw
    FROM (SELECT *, unnest(sig_names) AS channel FROM readable_records JOIN record_frames USING (record_id))
)
