-- Customers source table replayed to the log's last LSN.
WITH state_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM customer_log WHERE operation <> 3
),
state AS (
    SELECT customer_id, full_name, email, phone, address, city, state_code, created_at, updated_at FROM state_ranked WHERE last_rank = 1 AND operation <> 1
)
SELECT * FROM state
