-- uses: clean_readings
SELECT subject_id, count(coalesce(peep, tidal_volume)) AS ventilator_rows, ventilator_rows > 0 AS invasive,
       CASE WHEN invasive THEN 'INVASIVE_VENT' WHEN md5(subject_id) >= '8' THEN 'NIV' ELSE 'HFNC' END
           AS ventilation_type
FROM clean_readings
GROUP BY subject_id
