-- Change rows between the cards state at the median LSN and at the last LSN.
WITH median_lsn AS (
    SELECT start_lsn FROM (
        SELECT start_lsn, row_number() OVER (ORDER BY start_lsn) - 1 AS i, count(*) OVER () AS n
        FROM (SELECT DISTINCT start_lsn FROM card_log)
    ) WHERE i = (n - 1) // 2
),
a_state_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM card_log WHERE operation <> 3 AND start_lsn <= (SELECT start_lsn FROM median_lsn)
),
a_state AS (
    SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, created_at, updated_at FROM a_state_ranked WHERE last_rank = 1 AND operation <> 1
),
b_state_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM card_log WHERE operation <> 3
),
b_state AS (
    SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, created_at, updated_at FROM b_state_ranked WHERE last_rank = 1 AND operation <> 1
)
SELECT coalesce(b.card_id, a.card_id) AS card_id,
       CAST(CASE WHEN a.card_id IS NULL THEN 2 WHEN b.card_id IS NULL THEN 1 ELSE 4 END AS INTEGER) AS op,
       CASE WHEN b.card_id IS NOT NULL THEN b.customer_id ELSE a.customer_id END AS customer_id, CASE WHEN b.card_id IS NOT NULL THEN b.card_number ELSE a.card_number END AS card_number, CASE WHEN b.card_id IS NOT NULL THEN b.status ELSE a.status END AS status, CASE WHEN b.card_id IS NOT NULL THEN b.credit_limit ELSE a.credit_limit END AS credit_limit, CASE WHEN b.card_id IS NOT NULL THEN b.available_limit ELSE a.available_limit END AS available_limit, CASE WHEN b.card_id IS NOT NULL THEN b.created_at ELSE a.created_at END AS created_at, CASE WHEN b.card_id IS NOT NULL THEN b.updated_at ELSE a.updated_at END AS updated_at
FROM a_state a FULL OUTER JOIN b_state b ON a.card_id = b.card_id
WHERE a.card_id IS NULL OR b.card_id IS NULL OR a.customer_id IS DISTINCT FROM b.customer_id OR a.card_number IS DISTINCT FROM b.card_number OR a.status IS DISTINCT FROM b.status OR a.credit_limit IS DISTINCT FROM b.credit_limit OR a.available_limit IS DISTINCT FROM b.available_limit OR a.created_at IS DISTINCT FROM b.created_at OR a.updated_at IS DISTINCT FROM b.updated_at
