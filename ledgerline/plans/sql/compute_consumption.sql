-- Attempts and run seconds per layer and start day.
SELECT layer, CAST(started_at AS DATE) AS day, count(*) AS attempts,
       sum(date_diff('microsecond', started_at, ended_at) / 1e6) AS run_seconds
FROM run_log
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY layer, CAST(started_at AS DATE)
