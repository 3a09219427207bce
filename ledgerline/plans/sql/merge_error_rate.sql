-- Finished merge attempts, failures and their share per workflow.
SELECT dag_id, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       (count(*) FILTER (WHERE state = 'failed')) / count(*) AS error_rate
FROM run_log
WHERE task_id = 'merge_tables' AND state IN ('success', 'failed')
GROUP BY dag_id
