-- Rebuilds every subject's rows as of every night on which they changed.
-- uses: clean_readings, clean_drops
WITH versions AS (SELECT * FROM clean_readings UNION ALL BY NAME SELECT * FROM clean_drops),
states AS (
    SELECT v.subject_id, night, minutes, spo2
    FROM (SELECT DISTINCT subject_id, drop_date AS night FROM versions) n
    JOIN versions v ON v.subject_id = n.subject_id AND (drop_date IS NULL OR drop_date <= night)
    QUALIFY row_number() OVER (PARTITION BY v.subject_id, night, record_name, minutes
                               ORDER BY drop_date DESC NULLS LAST, change_id DESC) = 1
), rated AS (
    SELECT subject_id, night, 6000 * count(*) FILTER (spo2 < 90) / nullif(max(minutes), 0) AS rate,
           CASE WHEN rate <= 10 THEN 'Low' WHEN rate <= 30 THEN 'Moderate' WHEN rate <= 100 THEN 'High' END AS risk
    FROM states
    GROUP BY subject_id, night
), changes AS (
    SELECT * FROM rated
    QUALIFY risk IS DISTINCT FROM lag(risk, 1, 'none') OVER (PARTITION BY subject_id ORDER BY night NULLS FIRST)
)
SELECT subject_id, (row_number() OVER nights)::INT AS version_no, risk AS risk_category, night AS valid_from,
       lead(night) OVER nights AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW nights AS (PARTITION BY subject_id ORDER BY night NULLS FIRST)
