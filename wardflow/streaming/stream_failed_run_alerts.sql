-- uses: clean_run_steps
SELECT run_id, step, min(ts) FILTER (is_bad) AS first_failed_at, count(DISTINCT ts) FILTER (is_bad) AS failures,
       max(ts) > max(ts) FILTER (is_bad) AS recovered
FROM clean_run_steps
GROUP BY run_id, step
HAVING failures > 0
