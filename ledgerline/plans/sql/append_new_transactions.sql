-- Source transactions at the last LSN plus the id-less bronze rows, numbered after the last id
-- in landing order, with currency BRL and the three timestamps at 2024-07-01 by default.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM txn_log WHERE operation <> 3
),
target AS (
    SELECT transaction_id, card_id, merchant, amount, currency, status, event_ts, created_at, updated_at
    FROM ranked WHERE last_rank = 1 AND operation <> 1
),
arrivals AS (
    SELECT card_id, merchant, amount, status,
           row_number() OVER (ORDER BY _file, _row, card_id NULLS FIRST, merchant NULLS FIRST, amount NULLS FIRST, status NULLS FIRST) AS n
    FROM bronze_txns WHERE transaction_id IS NULL
)
SELECT * FROM target
UNION ALL
SELECT (SELECT coalesce(max(transaction_id), 0) FROM target) + n, card_id, merchant, amount, 'BRL', status,
       TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
FROM arrivals
