-- Minutes from the month's latest event to its latest landing, both cut to the minute.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month,
       date_diff('minute', date_trunc('minute', max(event_ts)), date_trunc('minute', max(landed_at))) AS latency_min
FROM fct_transactions
GROUP BY 1
