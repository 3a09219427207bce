-- Latest landed row per transaction; NULL landing times become the merge time.
WITH stamped AS (
    SELECT transaction_id, card_id, merchant, amount, currency, status, event_ts, coalesce(landed_at, TIMESTAMP '2024-07-01 00:00:00') AS landed_at, _file, _row
    FROM bronze_txns
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, _file DESC, _row DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
    FROM stamped WHERE transaction_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM stamped WHERE transaction_id IS NULL
