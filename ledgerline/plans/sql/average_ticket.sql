-- Total amount over all rows of the month, NULL amounts counting in the denominator.
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, CAST(sum(amount) AS DOUBLE) / count(*) AS average_ticket
FROM fct_transactions
GROUP BY 1
