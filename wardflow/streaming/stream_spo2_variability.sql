-- uses: timely_saturation
WITH ticks AS (
    SELECT subject_id, record_name, measured_at,
           coalesce(last(reading ORDER BY message_id) FILTER (channel = 'SpO2'),
                    last(reading ORDER BY message_id) FILTER (channel = 'SAO2')) AS spo2
    FROM timely_saturation
    GROUP BY subject_id, record_name, measured_at
)
SELECT *, list_stddev_samp(list(spo2) OVER last_ten) AS spo2_variability
FROM ticks
WINDOW last_ten AS (PARTITION BY subject_id, record_name ORDER BY measured_at ROWS 9 PRECEDING)
