-- Fact kept by daily runs from 2024-03-02 to 2024-07-01: a row is written by the first run at or
-- after its landing, a key keeps its latest landed row, and the card holder is resolved against
-- the card versions as they stood at that run (a version closed after the run counts as open).
WITH txn AS (
    SELECT transaction_id, card_id, merchant, amount, currency, status, event_ts, landed_at, _file, _row,
           CASE WHEN landed_at <= TIMESTAMP '2024-03-02 00:00:00' THEN TIMESTAMP '2024-03-02 00:00:00'
                WHEN landed_at = date_trunc('day', landed_at) THEN landed_at
                ELSE date_trunc('day', landed_at) + INTERVAL 1 DAY END AS run_at
    FROM bronze_txns
    WHERE landed_at IS NOT NULL AND landed_at <= TIMESTAMP '2024-07-01 00:00:00'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, _file DESC, _row DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
    FROM txn WHERE transaction_id IS NOT NULL
),
written AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM txn WHERE transaction_id IS NULL
),
ranked_card AS (
    SELECT *, row_number() OVER (PARTITION BY card_id, landed_at ORDER BY _file DESC, _row DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST) AS rn
    FROM bronze_cards WHERE card_id IS NOT NULL AND landed_at IS NOT NULL
),
card_versions AS (
    SELECT card_id, customer_id, landed_at AS valid_from,
           lead(landed_at) OVER (PARTITION BY card_id ORDER BY landed_at) AS valid_to
    FROM ranked_card WHERE rn = 1
)
SELECT w.transaction_id, w.card_id, c.customer_id, w.merchant, w.amount, w.currency, w.status,
       w.event_ts, w.landed_at, w.run_at AS processed_at
FROM written w
LEFT JOIN card_versions c ON w.card_id = c.card_id
    AND c.valid_from <= w.run_at AND c.valid_from <= w.event_ts
    AND w.event_ts < coalesce(CASE WHEN c.valid_to <= w.run_at THEN c.valid_to END, TIMESTAMP '2999-12-31 00:00:00')
