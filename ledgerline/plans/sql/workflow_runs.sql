-- Overlaps are found here by comparing each run with all others of its workflow.
WITH tasks AS (
    SELECT dag_id, run_id, task_id, arg_max(state, (try_number, attempt_id)) AS state, min(queued_at) AS queued_at,
           max(ended_at) AS ended_at, count(*) FILTER (WHERE try_number > 1) AS retries
    FROM run_log GROUP BY ALL
),
runs AS (
    SELECT dag_id, run_id, count(*) AS tasks, sum(retries) AS retries,
           CASE WHEN bool_or(state = 'running') THEN 'running' WHEN bool_and(state = 'success') THEN 'success' ELSE 'failed' END AS outcome,
           min(queued_at) AS queued_at,
           CASE WHEN NOT bool_or(state = 'running') THEN max(ended_at) END AS ended_at
    FROM tasks GROUP BY dag_id, run_id
)
SELECT r.*, epoch_us(ended_at - queued_at) / 1e6 AS duration_s, epoch_us(ended_at - queued_at) > 1800000000 AS late,
       CASE WHEN ended_at IS NOT NULL THEN EXISTS (
           SELECT 1 FROM runs o WHERE o.dag_id = r.dag_id AND o.run_id <> r.run_id AND o.queued_at >= r.queued_at AND o.queued_at < r.ended_at) END AS overlaps
FROM runs r
