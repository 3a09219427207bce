-- The 21 declared checks on staging, dimensions and fact at 2024-07-01 for role ANALYST.
WITH dup AS (
    SELECT 'stg_transactions' AS t, count(*) AS n FROM (SELECT transaction_id FROM stg_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_customers', count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_cards', count(*) FROM (SELECT card_id FROM stg_cards WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fct_transactions', count(*) FROM (SELECT transaction_id FROM fct_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
checks AS (
    SELECT 'stg_transactions' AS table_name, 'not_null' AS check_name, 'transaction_id' AS column_name,
           (SELECT count(*) FROM stg_transactions WHERE transaction_id IS NULL) AS observed
    UNION ALL SELECT 'stg_transactions', 'unique', 'transaction_id', (SELECT n FROM dup WHERE t = 'stg_transactions')
    UNION ALL SELECT 'stg_transactions', 'not_null', 'card_id', (SELECT count(*) FROM stg_transactions WHERE card_id IS NULL)
    UNION ALL SELECT 'stg_customers', 'not_null', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_customers', 'unique', 'customer_id', (SELECT n FROM dup WHERE t = 'stg_customers')
    UNION ALL SELECT 'stg_customers', 'not_null', 'email', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
    UNION ALL SELECT 'stg_cards', 'not_null', 'card_id', (SELECT count(*) FROM stg_cards WHERE card_id IS NULL)
    UNION ALL SELECT 'stg_cards', 'unique', 'card_id', (SELECT n FROM dup WHERE t = 'stg_cards')
    UNION ALL SELECT 'dim_customers_scd2', 'not_null', 'customer_id', (SELECT count(*) FROM dim_customers_scd2 WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customers_scd2', 'accepted_values', 'is_current', (SELECT count(*) FROM dim_customers_scd2 WHERE is_current IS NOT NULL AND is_current NOT IN (true, false))
    UNION ALL SELECT 'dim_customers_scd2', 'missing_count', 'customer_id', (SELECT count(*) FROM dim_customers_scd2 WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customers_scd2', 'valid_email_format', 'email', (SELECT count(*) FROM dim_customers_scd2 WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+[.][^@]+'))
    UNION ALL SELECT 'dim_cards_scd2', 'not_null', 'card_id', (SELECT count(*) FROM dim_cards_scd2 WHERE card_id IS NULL)
    UNION ALL SELECT 'dim_cards_scd2', 'accepted_values', 'is_current', (SELECT count(*) FROM dim_cards_scd2 WHERE is_current IS NOT NULL AND is_current NOT IN (true, false))
    UNION ALL SELECT 'fct_transactions', 'not_null', 'transaction_id', (SELECT count(*) FROM fct_transactions WHERE transaction_id IS NULL)
    UNION ALL SELECT 'fct_transactions', 'not_null', 'processed_at', (SELECT count(*) FROM fct_transactions WHERE processed_at IS NULL)
    UNION ALL SELECT 'fct_transactions', 'row_count', NULL, (SELECT count(*) FROM fct_transactions)
    UNION ALL SELECT 'fct_transactions', 'freshness', 'event_ts', (SELECT date_sub('second', max(event_ts), TIMESTAMP '2024-07-01 00:00:00') FROM fct_transactions)
    UNION ALL SELECT 'fct_transactions', 'high_value_requires_pci_role', 'amount', (SELECT count(*) FROM fct_transactions WHERE amount > 10000)
    UNION ALL SELECT 'fct_transactions', 'unique', 'transaction_id', (SELECT n FROM dup WHERE t = 'fct_transactions')
    UNION ALL SELECT 'fct_transactions', 'duplicate_count', 'transaction_id', (SELECT n FROM dup WHERE t = 'fct_transactions')
)
SELECT table_name, check_name, column_name, CAST(observed AS BIGINT) AS observed,
       coalesce(CASE check_name WHEN 'row_count' THEN observed > 0
                                WHEN 'freshness' THEN observed < 86400
                                ELSE observed = 0 END, false) AS passed
FROM checks
