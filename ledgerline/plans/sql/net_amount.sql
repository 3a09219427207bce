-- Approved minus charged-back amount per month; a missing side counts as zero.
WITH m AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month,
           sum(amount) FILTER (WHERE upper(status) = 'APPROVED') AS approved,
           sum(amount) FILTER (WHERE upper(status) = 'CHARGEBACK') AS chargeback
    FROM fct_transactions
    GROUP BY 1
)
SELECT month, coalesce(approved - chargeback, approved, -chargeback) AS net_amount
FROM m
