-- At most one net change per customer over the whole log (before-images ignored).
WITH ch AS (
    SELECT * FROM customer_log WHERE operation <> 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank,
           first_value(operation) OVER (PARTITION BY customer_id ORDER BY start_lsn, seqval, operation) AS first_op
    FROM ch
),
net AS (
    SELECT customer_id,
           CASE WHEN first_op = 2 AND operation IN (2, 4) THEN 2
                WHEN first_op = 2 THEN NULL
                WHEN operation IN (2, 4) THEN 4
                ELSE 1 END AS net_op,
           start_lsn AS last_lsn, full_name, email, phone, address, city, state_code, created_at, updated_at
    FROM ranked WHERE last_rank = 1
)
SELECT customer_id, CAST(net_op AS INTEGER) AS net_op, last_lsn, full_name, email, phone, address, city, state_code, created_at, updated_at FROM net WHERE net_op IS NOT NULL
