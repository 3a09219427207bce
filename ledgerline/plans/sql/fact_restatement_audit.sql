-- Transactions whose credited holder differs between the run-by-run fact and a full rebuild,
-- or that only one of the two holds.
WITH i AS (SELECT * FROM fct_transactions_incremental WHERE transaction_id IS NOT NULL),
f AS (SELECT * FROM fct_transactions WHERE transaction_id IS NOT NULL)
SELECT coalesce(f.transaction_id, i.transaction_id) AS transaction_id,
       coalesce(f.card_id, i.card_id) AS card_id,
       coalesce(f.event_ts, i.event_ts) AS event_ts,
       i.customer_id AS credited_customer_id,
       f.customer_id AS restated_customer_id,
       i.processed_at AS credited_at,
       CASE WHEN f.transaction_id IS NULL THEN 'only_incremental'
            WHEN i.transaction_id IS NULL THEN 'only_full'
            ELSE 'holder_changed' END AS reason
FROM i FULL OUTER JOIN f ON i.transaction_id = f.transaction_id
WHERE i.transaction_id IS NULL OR f.transaction_id IS NULL
   OR i.customer_id IS DISTINCT FROM f.customer_id
