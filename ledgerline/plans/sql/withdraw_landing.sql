-- The fact with and without the files of one run date, side by side.
WITH txns_left AS (
    WITH stamped AS (
        SELECT transaction_id, card_id, merchant, amount, currency, status, event_ts, coalesce(landed_at, TIMESTAMP '2024-07-01 00:00:00') AS landed_at, _file, _row
        FROM (SELECT * FROM bronze_txns WHERE _file NOT LIKE '%/dt=20240420/%')
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, _file DESC, _row DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
        FROM stamped WHERE transaction_id IS NOT NULL
    )
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM stamped WHERE transaction_id IS NULL
),
cards_left AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY card_id, landed_at ORDER BY _file DESC, _row DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST) AS rn
        FROM (SELECT * FROM bronze_cards WHERE _file NOT LIKE '%/dt=20240420/%') WHERE card_id IS NOT NULL AND landed_at IS NOT NULL
    ),
    versions AS (
        SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, landed_at AS valid_from,
               lead(landed_at) OVER (PARTITION BY card_id ORDER BY landed_at) AS valid_to
        FROM ranked WHERE rn = 1
    )
    SELECT *, valid_to IS NULL AS is_current FROM versions
),
after AS (
    SELECT t.*, held.customer_id FROM txns_left t ASOF LEFT JOIN cards_left held ON t.card_id = held.card_id AND t.event_ts >= held.valid_from
)
SELECT o.transaction_id, CASE WHEN n.transaction_id IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       o.customer_id, n.customer_id, o.status, n.status, o.amount, n.amount
FROM fct_transactions o LEFT JOIN after n USING (transaction_id)
WHERE o.transaction_id IS NOT NULL AND (n.transaction_id IS NULL OR
      (o.card_id, o.customer_id, o.merchant, o.amount, o.currency, o.status, o.event_ts, o.landed_at) IS DISTINCT FROM
      (n.card_id, n.customer_id, n.merchant, n.amount, n.currency, n.status, n.event_ts, n.landed_at))
