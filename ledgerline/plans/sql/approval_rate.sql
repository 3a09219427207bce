-- Approved share of the month's total amount; NULL for a zero or missing total.
WITH m AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, sum(amount) AS total,
           sum(amount) FILTER (WHERE upper(status) = 'APPROVED') AS approved
    FROM fct_transactions
    GROUP BY 1
)
SELECT month, CASE WHEN total <> 0 THEN CAST(approved AS DOUBLE) / CAST(total AS DOUBLE) END AS approval_rate
FROM m
