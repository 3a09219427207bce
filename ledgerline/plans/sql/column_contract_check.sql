-- Required columns and maximum text lengths (in characters) of the curated tables.
WITH r AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE customer_id IS NULL) AS failing_rows FROM curated_customers
    UNION ALL
    SELECT 'customers' AS table_name, 'full_name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE full_name IS NULL) AS failing_rows FROM curated_customers
    UNION ALL
    SELECT 'customers' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE email IS NULL) AS failing_rows FROM curated_customers
    UNION ALL
    SELECT 'customers', 'full_name', 'max_length', 120, count(*) FILTER (WHERE length(full_name) > 120) FROM curated_customers
    UNION ALL
    SELECT 'customers', 'email', 'max_length', 256, count(*) FILTER (WHERE length(email) > 256) FROM curated_customers
    UNION ALL
    SELECT 'customers', 'phone', 'max_length', 32, count(*) FILTER (WHERE length(phone) > 32) FROM curated_customers
    UNION ALL
    SELECT 'customers', 'address', 'max_length', 256, count(*) FILTER (WHERE length(address) > 256) FROM curated_customers
    UNION ALL
    SELECT 'customers', 'city', 'max_length', 120, count(*) FILTER (WHERE length(city) > 120) FROM curated_customers
    UNION ALL
    SELECT 'customers', 'state_code', 'max_length', 2, count(*) FILTER (WHERE length(state_code) > 2) FROM curated_customers
    UNION ALL
    SELECT 'cards' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE card_id IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE customer_id IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards' AS table_name, 'card_number' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE card_number IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards' AS table_name, 'status' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE status IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards' AS table_name, 'credit_limit' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE credit_limit IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards' AS table_name, 'available_limit' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE available_limit IS NULL) AS failing_rows FROM curated_cards
    UNION ALL
    SELECT 'cards', 'card_number', 'max_length', 32, count(*) FILTER (WHERE length(card_number) > 32) FROM curated_cards
    UNION ALL
    SELECT 'cards', 'status', 'max_length', 20, count(*) FILTER (WHERE length(status) > 20) FROM curated_cards
    UNION ALL
    SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE transaction_id IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE card_id IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'merchant' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE merchant IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'amount' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE amount IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'currency' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE currency IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'status' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE status IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions' AS table_name, 'event_ts' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE event_ts IS NULL) AS failing_rows FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'merchant', 'max_length', 200, count(*) FILTER (WHERE length(merchant) > 200) FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'currency', 'max_length', 3, count(*) FILTER (WHERE length(currency) > 3) FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'status', 'max_length', 20, count(*) FILTER (WHERE length(status) > 20) FROM curated_transactions
)
SELECT *, failing_rows = 0 AS passed FROM r
