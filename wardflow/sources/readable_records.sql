-- The headers of the numerics records that extraction can read.
-- uses: unreadable_records
SELECT record_id, sig_names, split_part(path, '/', 2) AS subject_id,
       regexp_replace(split_part(path, '/', 3), '\.hea$', '') AS record_name
FROM record_headers
WHERE ends_with(path, 'n.hea') AND record_id NOT IN (SELECT record_id FROM unreadable_records)
