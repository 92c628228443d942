-- uses: clean_run_steps
WITH judged AS (SELECT *, is_bad AND ts = max(ts) OVER (PARTITION BY run_id, step) AS fails FROM clean_run_steps)
SELECT run_id, min(ts) AS started_at, max(ts) AS completed_at, count(DISTINCT step) AS steps_logged,
       coalesce(list(DISTINCT step ORDER BY step) FILTER (fails), []) AS failed_steps,
       if(bool_or(fails), 'FAILED', 'SUCCESS') AS overall
FROM judged
GROUP BY run_id
