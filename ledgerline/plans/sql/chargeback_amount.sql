-- Amount of rows whose upper-cased status is exactly CHARGEBACK, per month.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, sum(amount) FILTER (WHERE upper(status) = 'CHARGEBACK') AS chargeback_amount
FROM fct_transactions
GROUP BY 1
