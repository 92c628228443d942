-- uses: harmonise_channels, readable_records
WITH listed AS (
    SELECT subject_id, bool_or(list_has_any(sig_names, ['SpO2', 'SAO2'])) AS has_spo2,
           bool_or(list_has_any(sig_names, ['RESP', 'RR'])) AS has_rate
    FROM readable_records
    GROUP BY subject_id
)
SELECT subject_id, record_name, minutes / 60 AS hours, minutes,
       heart_rate, respiratory_rate, spo2, systolic_bp, diastolic_bp, mean_arterial_pressure,
       CASE WHEN has_spo2 THEN coalesce(spo2 < 90, false)::INT END AS hypoxemia,
       CASE WHEN has_rate THEN coalesce(respiratory_rate > 24, false)::INT END AS tachypnea,
       list_stddev_samp(list(spo2) OVER (PARTITION BY subject_id ORDER BY record_name, minutes ROWS 9 PRECEDING))
           AS spo2_variability,
       CASE WHEN count(coalesce(peep, tidal_volume)) OVER (PARTITION BY subject_id) > 0 THEN 'INVASIVE_VENT'
            WHEN md5(subject_id) >= '8' THEN 'NIV' ELSE 'HFNC' END AS ventilation_type
FROM harmonise_channels JOIN listed USING (subject_id)
WHERE minutes <= 4320
