-- Card type 2 dimension.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id, landed_at ORDER BY _file DESC, _row DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST) AS rn
    FROM bronze_cards WHERE card_id IS NOT NULL AND landed_at IS NOT NULL
),
versions AS (
    SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, landed_at AS valid_from,
           lead(landed_at) OVER (PARTITION BY card_id ORDER BY landed_at) AS valid_to
    FROM ranked WHERE rn = 1
)
SELECT *, valid_to IS NULL AS is_current FROM versions
