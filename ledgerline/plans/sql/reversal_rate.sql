-- Share of the month's rows whose upper-cased status is exactly CHARGEBACK.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE upper(status) = 'CHARGEBACK') AS DOUBLE) / count(*) AS reversal_rate
FROM fct_transactions
GROUP BY 1
