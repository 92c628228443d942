-- The bins of all three dashboard histograms.
-- uses: clean_readings
WITH observed (chart, bins, value) AS (
    SELECT 'spo2', 50, spo2 FROM clean_readings WHERE spo2 > 0
    UNION ALL SELECT 'respiratory_rate', 40, respiratory_rate FROM clean_readings WHERE respiratory_rate > 0
    UNION ALL SELECT 'monitoring_hours', 20, max(minutes) / 60 FROM clean_readings GROUP BY subject_id
), axes AS (
    SELECT chart, min(value) AS low, if(min(value) = max(value), 1, bins) AS used, (max(value) - low) / used AS width
    FROM observed
    GROUP BY chart, bins
), placed AS (
    SELECT chart, value, if(used = 1, 0, least(floor((value - low) / width + 1e-9), used - 1)) AS bin_no
    FROM observed JOIN axes USING (chart)
)
SELECT chart, bin_no::INT AS bin_no, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high,
       count(value) AS members
FROM (SELECT *, unnest(range(used)) AS bin_no FROM axes) LEFT JOIN placed USING (chart, bin_no)
GROUP BY chart, bin_no, low, width
