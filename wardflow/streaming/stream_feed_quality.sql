-- uses: clean_feed
WITH watched (channel, vital, low, high) AS (
    VALUES ('SpO2', 'spo2', 70, 100), ('SAO2', 'spo2', 70, 100),
           ('RESP', 'respiratory_rate', 5, 50), ('RR', 'respiratory_rate', 5, 50),
           ('HR', 'heart_rate', 30, 200), ('PULSE', 'heart_rate', 30, 200)
)
SELECT date_trunc('hour', received_at) AS hour_start, vital, count(*) AS messages, count(reading) AS filled,
       100 * filled / messages AS completeness_pct, count(*) FILTER (reading NOT BETWEEN low AND high) AS out_of_range,
       if(100 * filled < 95 * messages OR 100 * out_of_range > 5 * filled, 'WARN', 'PASS') AS status
FROM clean_feed JOIN watched USING (channel)
GROUP BY hour_start, vital
