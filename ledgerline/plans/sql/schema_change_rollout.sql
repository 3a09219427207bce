-- Both runs resolved by themselves, then joined on the id.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, _file DESC, _row DESC, card_id DESC NULLS LAST,
                                     merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
                                     event_ts DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM bronze_txns WHERE landed_at <= TIMESTAMP '2024-04-01')
    ) WHERE rn = 1 OR transaction_id IS NULL
),
second AS (SELECT * FROM curated_transactions WHERE landed_at > (SELECT coalesce(max(landed_at), TIMESTAMP '1900-01-01') FROM first)),
rows AS (
    SELECT f.transaction_id, f.card_id, f.merchant, f.amount, f.currency, f.status, f.event_ts, f.landed_at,
           TIMESTAMP '2024-04-01' AS processed_at, NULL AS mcc
    FROM first f WHERE f.transaction_id IS NULL OR f.transaction_id NOT IN (SELECT transaction_id FROM second WHERE transaction_id IS NOT NULL)
    UNION ALL
    SELECT s.transaction_id, s.card_id, s.merchant, s.amount, f.currency, s.status, s.event_ts, s.landed_at, TIMESTAMP '2024-07-01', m.mcc
    FROM second s LEFT JOIN first f ON f.transaction_id = s.transaction_id LEFT JOIN merchant_codes m ON m.merchant = s.merchant
)
SELECT r.transaction_id, r.card_id, c.customer_id, r.merchant, r.amount, r.currency, r.status, r.event_ts, r.landed_at, r.processed_at, r.mcc
FROM rows r LEFT JOIN dim_cards_scd2 c
  ON c.card_id = r.card_id AND c.valid_from <= r.event_ts AND r.event_ts < coalesce(c.valid_to, TIMESTAMP '2999-12-31')
