-- Each reading with every attribute that the measures can be sliced by.
-- uses: clean_readings, sliced_patients, dim_time
SELECT subject_id, spo2, heart_rate, respiratory_rate, risk_category, invasive, shift, day_of_stay, period,
       if(spo2 < 70 OR spo2 > 100, 'Out_of_range', 'Valid') AS quality_flag
FROM clean_readings JOIN sliced_patients USING (subject_id) JOIN dim_time ON hour = hour_key
