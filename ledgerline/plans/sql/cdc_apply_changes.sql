-- Cards state at the median LSN with the later net changes applied: the state at the last LSN.
WITH b_state_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY start_lsn DESC, seqval DESC, operation DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS last_rank
    FROM card_log WHERE operation <> 3
),
b_state AS (
    SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, created_at, updated_at FROM b_state_ranked WHERE last_rank = 1 AND operation <> 1
)
SELECT * FROM b_state
