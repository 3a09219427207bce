-- Attempts, failures, upstream-failed skips and runs with any failure per workflow.
SELECT dag_id, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'upstream_failed') AS upstream_failed,
       count(DISTINCT run_id) FILTER (WHERE state = 'failed') AS failed_runs
FROM run_log
GROUP BY dag_id
