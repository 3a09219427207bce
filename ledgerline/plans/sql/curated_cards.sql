-- Latest landed row per card; NULL landing times become the merge time.
WITH stamped AS (
    SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, coalesce(landed_at, TIMESTAMP '2024-07-01 00:00:00') AS landed_at, _file, _row
    FROM bronze_cards
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY landed_at DESC, _file DESC, _row DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST) AS rn
    FROM stamped WHERE card_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM stamped WHERE card_id IS NULL
