-- uses: clean_readings
SELECT h AS hour_key, h AS hour_of_stay, if(h % 24 BETWEEN 7 AND 18, 'Day', 'Night') AS shift,
       h // 24 + 1 AS day_of_stay,
       CASE WHEN h < 24 THEN 'First 24h' WHEN h < 48 THEN '24-48h' ELSE '48-72h' END AS period
FROM (SELECT unnest(generate_series(0, max(hour)))::INT AS h FROM clean_readings)
