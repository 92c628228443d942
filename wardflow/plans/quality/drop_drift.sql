-- The population stability index of each night's drop against the stored readings.
-- uses: clean_readings, clean_drops
WITH both_tables AS (
    SELECT drop_date, spo2, respiratory_rate, heart_rate FROM clean_drops
    UNION ALL SELECT NULL, spo2, respiratory_rate, heart_rate FROM clean_readings
), readings AS (
    SELECT drop_date, unnest(['spo2', 'respiratory_rate', 'heart_rate']) AS vital,
           unnest([spo2, respiratory_rate, heart_rate]) AS value, unnest([70, 5, 30]) AS low,
           unnest([100, 50, 200]) AS high
    FROM both_tables
), counts AS (
    SELECT drop_date, vital, count(*) AS in_bin,
           CASE WHEN value IS NULL THEN 12 WHEN value < low THEN 10 WHEN value > high THEN 11
                ELSE least(floor((value - low) * 10 / (high - low)), 9) END AS own_bin
    FROM readings
    GROUP BY ALL
), shares AS (
    SELECT drop_date, vital, bin, sum(in_bin)::BIGINT AS readings,
           (sum(if(own_bin = bin, in_bin, 0))::DOUBLE + 0.5) / (readings + 6.5) AS share
    FROM (SELECT *, unnest(range(13)) AS bin FROM counts)
    GROUP BY drop_date, vital, bin
)
SELECT arrived.drop_date, vital, arrived.readings,
       sum((arrived.share - stored.share) * ln(arrived.share / stored.share)) AS stability_index,
       CASE WHEN stability_index < 0.1 THEN 'none' WHEN stability_index < 0.25 THEN 'moderate' ELSE 'major' END AS shift
FROM shares arrived JOIN shares stored USING (vital, bin)
WHERE arrived.drop_date IS NOT NULL AND stored.drop_date IS NULL
GROUP BY arrived.drop_date, vital, arrived.readings
