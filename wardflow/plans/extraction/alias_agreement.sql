-- How each alias channel compares with the preferred one, over the frames of the readable records.
-- uses: record_values
WITH aliases (standard_name, preferred, alias) AS (
    VALUES ('heart_rate', 'HR', 'PULSE'), ('spo2', 'SpO2', 'SAO2'), ('respiratory_rate', 'RESP', 'RR')
), frames AS (
    SELECT standard_name, preferred, alias, max(value) FILTER (channel = preferred) AS first_value,
           max(value) FILTER (channel = alias) AS alias_value,
           CASE WHEN first_value > 0 AND alias_value > 0 THEN alias_value - first_value END AS difference
    FROM aliases LEFT JOIN record_values ON channel IN (preferred, alias)
    GROUP BY standard_name, preferred, alias, record_id, sample_no
)
SELECT standard_name, preferred, alias, count(alias_value) FILTER (first_value IS NULL) AS stand_ins,
       count(difference) AS pairs, avg(difference) AS bias,
       bias - 1.96 * stddev_samp(difference) AS lower_limit, bias + 1.96 * stddev_samp(difference) AS upper_limit
FROM frames
GROUP BY standard_name, preferred, alias
