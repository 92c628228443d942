-- The dropped rows with NaN as null, and the hour of stay of each.
SELECT change_id, drop_date, quality_flag, subject_id, record_name, minutes,
       CASE WHEN isfinite(heart_rate) THEN heart_rate END AS heart_rate,
       CASE WHEN isfinite(respiratory_rate) THEN respiratory_rate END AS respiratory_rate,
       CASE WHEN isfinite(spo2) THEN spo2 END AS spo2,
       CASE WHEN isfinite(systolic_bp) THEN systolic_bp END AS systolic_bp,
       CASE WHEN isfinite(diastolic_bp) THEN diastolic_bp END AS diastolic_bp,
       CASE WHEN isfinite(mean_arterial_pressure) THEN mean_arterial_pressure END AS mean_arterial_pressure,
       CASE WHEN isfinite(peep) THEN peep END AS peep,
       CASE WHEN isfinite(tidal_volume) THEN tidal_volume END AS tidal_volume,
       round_even(minutes / 60, 0)::INT AS hour
FROM vital_drops
