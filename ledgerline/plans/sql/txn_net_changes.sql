-- At most one net change per transaction over the whole log (before-images ignored).
WITH ch AS (
    SELECT * FROM txn_log WHERE operation <> 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank,
           first_value(operation) OVER (PARTITION BY transaction_id ORDER BY start_lsn, seqval, operation) AS first_op
    FROM ch
),
net AS (
    SELECT transaction_id,
           CASE WHEN first_op = 2 AND operation IN (2, 4) THEN 2
                WHEN first_op = 2 THEN NULL
                WHEN operation IN (2, 4) THEN 4
                ELSE 1 END AS net_op,
           start_lsn AS last_lsn, card_id, merchant, amount, currency, status, event_ts, created_at, updated_at
    FROM ranked WHERE last_rank = 1
)
SELECT transaction_id, CAST(net_op AS INTEGER) AS net_op, last_lsn, card_id, merchant, amount, currency, status, event_ts, created_at, updated_at FROM net WHERE net_op IS NOT NULL
