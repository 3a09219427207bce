-- Source transactions at the last LSN; those charged back in bronze get status chargeback and updated_at 2024-07-01.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM txn_log WHERE operation <> 3
),
target AS (
    SELECT transaction_id, card_id, merchant, amount, currency, status, event_ts, created_at, updated_at
    FROM ranked WHERE last_rank = 1 AND operation <> 1
),
hit AS (SELECT DISTINCT transaction_id FROM bronze_txns WHERE upper(status) = 'CHARGEBACK' AND transaction_id IS NOT NULL)
SELECT t.transaction_id, t.card_id, t.merchant, t.amount, t.currency,
       CASE WHEN h.transaction_id IS NOT NULL THEN 'chargeback' ELSE t.status END AS status,
       t.event_ts, t.created_at,
       CASE WHEN h.transaction_id IS NOT NULL THEN TIMESTAMP '2024-07-01 00:00:00' ELSE t.updated_at END AS updated_at
FROM target t LEFT JOIN hit h ON t.transaction_id = h.transaction_id
