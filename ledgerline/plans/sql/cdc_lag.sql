-- Landing lag in seconds per landing date: count, mean, continuous 95th percentile, maximum.
WITH lags AS (
    SELECT CAST(landed_at AS DATE) AS landed_date,
           date_diff('microsecond', event_ts, landed_at) / 1e6 AS lag_s
    FROM bronze_txns
    WHERE landed_at IS NOT NULL AND event_ts IS NOT NULL
)
SELECT landed_date, count(*) AS row_count, avg(lag_s) AS avg_lag_s,
       quantile_cont(lag_s, 0.95) AS p95_lag_s, max(lag_s) AS max_lag_s
FROM lags
GROUP BY landed_date
