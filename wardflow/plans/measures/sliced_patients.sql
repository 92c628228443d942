-- Each patient with the attributes that filter the patient dimension.
-- uses: dim_patient
SELECT subject_id, monitoring_hours, coalesce(risk_category, 'Unrated') AS risk_category,
       ventilation_type = 'INVASIVE_VENT' AS invasive
FROM dim_patient
