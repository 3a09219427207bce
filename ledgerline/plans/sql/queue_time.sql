-- Attempts, mean and maximum wait between queueing and start per workflow and task.
SELECT dag_id, task_id, count(*) AS attempts,
       avg(date_diff('microsecond', queued_at, started_at) / 1e6) AS avg_wait_s,
       max(date_diff('microsecond', queued_at, started_at) / 1e6) AS max_wait_s
FROM run_log
WHERE started_at IS NOT NULL
GROUP BY dag_id, task_id
