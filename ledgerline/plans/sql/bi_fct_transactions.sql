-- Transaction fact in the BI contract with the keys of the versions valid at event time.
SELECT CAST(f.transaction_id AS VARCHAR) AS txn_id, timezone('UTC', f.event_ts) AS txn_ts,
       CAST('0x' || substr(md5(CAST(c.card_id AS VARCHAR) || '|' || CAST(epoch_us(c.valid_from) AS VARCHAR)), 1, 15) AS BIGINT) AS card_sk,
       CAST('0x' || substr(md5(CAST(cu.customer_id AS VARCHAR) || '|' || CAST(epoch_us(cu.valid_from) AS VARCHAR)), 1, 15) AS BIGINT) AS customer_sk,
       m.mcc, f.status, CAST(f.amount AS DOUBLE) AS amount, f.currency, CAST(NULL AS VARCHAR) AS auth_code,
       coalesce(upper(f.status) = 'CHARGEBACK', false) AS is_reversed,
       timezone('UTC', f.landed_at) AS ingestion_ts
FROM fct_transactions f
LEFT JOIN dim_cards_scd2 c ON f.card_id = c.card_id
    AND c.valid_from <= f.event_ts AND (c.valid_to IS NULL OR f.event_ts < c.valid_to)
LEFT JOIN dim_customers_scd2 cu ON f.customer_id = cu.customer_id
    AND cu.valid_from <= f.event_ts AND (cu.valid_to IS NULL OR f.event_ts < cu.valid_to)
LEFT JOIN merchant_codes m ON f.merchant = m.merchant
