-- Total amount per month of event time, all statuses and currencies.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM fct_transactions
GROUP BY 1
