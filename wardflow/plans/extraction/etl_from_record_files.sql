-- uses: record_files_decode
WITH first_of_name AS (
    SELECT * FROM record_files_decode
    WHERE sample_no <= 4320
    QUALIFY channel_no = min(channel_no) OVER (PARTITION BY subject_id, record_name, channel)
), samples AS (
    SELECT subject_id, record_name, sample_no,
           coalesce(max(reading) FILTER (channel = 'HR'), max(reading) FILTER (channel = 'PULSE')) AS heart_rate,
           coalesce(max(reading) FILTER (channel = 'SpO2'), max(reading) FILTER (channel = 'SAO2')) AS spo2,
           coalesce(max(reading) FILTER (channel = 'RESP'), max(reading) FILTER (channel = 'RR')) AS rate,
           count(reading) FILTER (channel IN ('PEEP', 'TIDAL VOL')) > 0 AS is_ventilated
    FROM first_of_name
    GROUP BY subject_id, record_name, sample_no
)
SELECT subject_id, count(DISTINCT record_name) AS records, count(*) AS measurements,
       max(sample_no) / 60 AS monitoring_hours,
       avg(spo2) AS spo2_mean, avg(rate) AS respiratory_rate_mean, avg(heart_rate) AS heart_rate_mean,
       count(*) FILTER (spo2 < 90) AS hypoxemia_sum, count(*) FILTER (rate > 24) AS tachypnea_sum,
       100 * hypoxemia_sum / nullif(monitoring_hours, 0) AS hypoxemia_rate, bool_or(is_ventilated) AS invasive
FROM samples
GROUP BY subject_id
