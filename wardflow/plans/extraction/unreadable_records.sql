WITH judged AS (
    SELECT record_id, path, count(DISTINCT sample_no) AS frames,
           CASE WHEN path IS NULL THEN 'no_header'
                WHEN coalesce(len(sig_names), 0) = 0 THEN 'no_channels'
                WHEN count(sample_no) = 0 THEN 'no_frames'
                WHEN bool_or(len(samples) IS DISTINCT FROM len(sig_names)) THEN 'bad_frame' END AS reason
    FROM record_headers FULL JOIN record_frames USING (record_id)
    WHERE path IS NULL OR ends_with(path, 'n.hea')
    GROUP BY record_id, path, sig_names
)
SELECT record_id, path, reason, frames FROM judged WHERE reason IS NOT NULL
