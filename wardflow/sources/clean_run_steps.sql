-- Each entry of the gate log once, with its time on the UTC clock.
SELECT DISTINCT run_id, step, status, make_timestamp(epoch_us(ts)) AS ts, details,
       NOT coalesce(status IN ('PASS', 'WARN', 'SKIP'), false) AS is_bad
FROM run_steps
