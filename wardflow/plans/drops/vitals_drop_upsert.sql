-- uses: clean_readings, clean_drops
SELECT subject_id, record_name, minutes, heart_rate, respiratory_rate, spo2,
       systolic_bp, diastolic_bp, mean_arterial_pressure, peep, tidal_volume, drop_date,
       CASE WHEN drop_date IS NULL THEN 'kept'
            WHEN bool_or(drop_date IS NULL) OVER reading THEN 'updated' ELSE 'inserted' END AS origin
FROM (SELECT * FROM clean_readings UNION ALL BY NAME SELECT * FROM clean_drops)
WINDOW reading AS (PARTITION BY subject_id, record_name, minutes)
QUALIFY row_number() OVER (reading ORDER BY drop_date DESC NULLS LAST, change_id DESC) = 1
