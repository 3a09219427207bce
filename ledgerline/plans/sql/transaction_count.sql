-- Fact rows per month of event time.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS transaction_count
FROM fct_transactions
GROUP BY 1
