-- uses: clean_feed
WITH winners AS (
    SELECT * FROM clean_feed
    WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, record_name, measured_at, channel ORDER BY message_id DESC) = 1
)
SELECT subject_id, record_name, measured_at,
       row_number() OVER clock - 1 AS minutes, (row_number() OVER clock - 1) / 60 AS hours,
       coalesce(max(reading) FILTER (channel = 'HR'), max(reading) FILTER (channel = 'PULSE')) AS heart_rate,
       coalesce(max(reading) FILTER (channel = 'SpO2'), max(reading) FILTER (channel = 'SAO2')) AS spo2,
       coalesce(max(reading) FILTER (channel = 'RESP'), max(reading) FILTER (channel = 'RR')) AS respiratory_rate,
       max(reading) FILTER (channel = 'PEEP') AS peep, max(reading) FILTER (channel = 'TIDAL VOL') AS tidal_volume
FROM winners
GROUP BY subject_id, record_name, measured_at
WINDOW clock AS (PARTITION BY subject_id, record_name ORDER BY measured_at)
