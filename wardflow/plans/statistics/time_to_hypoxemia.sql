-- The Kaplan-Meier estimate of staying free of hypoxemia, for ventilated patients and for the others.
-- uses: clean_readings
WITH followed AS (
    SELECT count(coalesce(peep, tidal_volume)) > 0 AS invasive,
           min(minutes) FILTER (spo2 > 0 AND spo2 < 90) AS onset, max(minutes) FILTER (spo2 > 0) AS last_seen
    FROM clean_readings
    GROUP BY subject_id
    HAVING last_seen IS NOT NULL
), hours AS (
    SELECT invasive, coalesce(onset, last_seen) // 60 AS hour,
           sum(count(*)) OVER (PARTITION BY invasive ORDER BY hour DESC)::BIGINT AS at_risk,
           count(onset) AS onsets, count(*) - count(onset) AS censored
    FROM followed
    GROUP BY invasive, hour
)
SELECT *, product(1 - onsets / at_risk) OVER so_far AS free_share,
       free_share * sqrt(sum(if(at_risk = onsets, 0, onsets / at_risk / (at_risk - onsets))) OVER so_far)
           AS standard_error
FROM hours
WINDOW so_far AS (PARTITION BY invasive ORDER BY hour)
