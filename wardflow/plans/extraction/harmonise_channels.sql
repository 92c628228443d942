-- uses: record_values
SELECT subject_id, record_name, sample_no AS minutes,
       coalesce(max(value) FILTER (channel = 'HR'), max(value) FILTER (channel = 'PULSE')) AS heart_rate,
       coalesce(max(value) FILTER (channel = 'SpO2'), max(value) FILTER (channel = 'SAO2')) AS spo2,
       coalesce(max(value) FILTER (channel = 'RESP'), max(value) FILTER (channel = 'RR')) AS respiratory_rate,
       max(value) FILTER (channel = 'ABPm') AS mean_arterial_pressure,
       max(value) FILTER (channel = 'ABPs') AS systolic_bp,
       max(value) FILTER (channel = 'ABPd') AS diastolic_bp,
       max(value) FILTER (channel = 'NBPs') AS systolic_bp_noninvasive,
       max(value) FILTER (channel = 'NBPd') AS diastolic_bp_noninvasive,
       max(value) FILTER (channel = 'PEEP') AS peep,
       max(value) FILTER (channel = 'TIDAL VOL') AS tidal_volume
FROM record_values
GROUP BY subject_id, record_name, sample_no
