-- uses: clean_drops, dim_patient
SELECT DISTINCT change_id, patient_key, hour AS hour_key, coalesce(mark, 1) AS quality_key, mark IS NULL AS defaulted
FROM (SELECT *, list_position(['Valid', 'Out_of_range', 'Suspicious'], quality_flag) AS mark FROM clean_drops)
LEFT JOIN dim_patient USING (subject_id)
