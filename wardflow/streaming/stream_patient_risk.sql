-- uses: feed_to_wide
SELECT subject_id, count(*) AS ticks, max(hours) AS monitoring_hours, avg(spo2) AS spo2_mean,
       count(*) FILTER (spo2 < 90) AS hypoxemia_sum, 6000 * hypoxemia_sum / nullif(max(minutes), 0) AS hypoxemia_rate,
       CASE WHEN hypoxemia_rate <= 10 THEN 'Low' WHEN hypoxemia_rate <= 30 THEN 'Moderate'
            WHEN hypoxemia_rate <= 100 THEN 'High' END AS risk_category,
       count(coalesce(peep, tidal_volume)) > 0 AS invasive
FROM feed_to_wide
GROUP BY subject_id
