-- At most one net change per card over the whole log (before-images ignored).
WITH ch AS (
    SELECT * FROM card_log WHERE operation <> 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank,
           first_value(operation) OVER (PARTITION BY card_id ORDER BY start_lsn, seqval, operation) AS first_op
    FROM ch
),
net AS (
    SELECT card_id,
           CASE WHEN first_op = 2 AND operation IN (2, 4) THEN 2
                WHEN first_op = 2 THEN NULL
                WHEN operation IN (2, 4) THEN 4
                ELSE 1 END AS net_op,
           start_lsn AS last_lsn, customer_id, card_number, status, credit_limit, available_limit, created_at, updated_at
    FROM ranked WHERE last_rank = 1
)
SELECT card_id, CAST(net_op AS INTEGER) AS net_op, last_lsn, customer_id, card_number, status, credit_limit, available_limit, created_at, updated_at FROM net WHERE net_op IS NOT NULL
