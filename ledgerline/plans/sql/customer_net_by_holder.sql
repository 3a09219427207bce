-- Approved, charged-back and net amount per card holder at event time.
SELECT customer_id, count(*)::BIGINT AS txn_count,
       sum(amount) FILTER (WHERE upper(status) = 'APPROVED')::DECIMAL(28,2) AS approved_amount,
       sum(amount) FILTER (WHERE upper(status) = 'CHARGEBACK')::DECIMAL(28,2) AS chargeback_amount,
       CASE WHEN sum(amount) FILTER (WHERE upper(status) = 'APPROVED') IS NULL
                 AND sum(amount) FILTER (WHERE upper(status) = 'CHARGEBACK') IS NULL THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE upper(status) = 'APPROVED'), 0)
                 - coalesce(sum(amount) FILTER (WHERE upper(status) = 'CHARGEBACK'), 0) END::DECIMAL(29,2) AS net_amount
FROM fct_transactions GROUP BY customer_id
