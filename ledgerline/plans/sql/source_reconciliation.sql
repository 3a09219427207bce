-- Daily windows grouped by key and date; the copy keeps the last window's row, deletes included.
WITH transactions AS (
    SELECT transaction_id AS row_id, commit_ts::DATE AS day, start_lsn, seqval, operation, ROW(card_id, merchant, amount, currency, status, event_ts) AS payload
    FROM txn_log WHERE operation <> 3
),
transactions_issues AS (
    SELECT 'transactions' AS table_name, row_id, held, source FROM (
        SELECT row_id, arg_max(last_row, day) FILTER (WHERE NOT (first_op = 2 AND last_op = 1)) AS held FROM (
            SELECT row_id, day, arg_min(operation, (start_lsn, seqval)) AS first_op, arg_max(operation, (start_lsn, seqval)) AS last_op,
                   arg_max(payload, (start_lsn, seqval)) AS last_row
            FROM transactions GROUP BY row_id, day
        ) GROUP BY row_id
    ) FULL JOIN (
        SELECT row_id, arg_max(payload, (start_lsn, seqval)) AS source FROM transactions GROUP BY row_id
        HAVING arg_max(operation, (start_lsn, seqval)) <> 1
    ) USING (row_id)
),
cards AS (
    SELECT card_id AS row_id, commit_ts::DATE AS day, start_lsn, seqval, operation, ROW(customer_id, card_number, status, credit_limit, available_limit) AS payload
    FROM card_log WHERE operation <> 3
),
cards_issues AS (
    SELECT 'cards' AS table_name, row_id, held, source FROM (
        SELECT row_id, arg_max(last_row, day) FILTER (WHERE NOT (first_op = 2 AND last_op = 1)) AS held FROM (
            SELECT row_id, day, arg_min(operation, (start_lsn, seqval)) AS first_op, arg_max(operation, (start_lsn, seqval)) AS last_op,
                   arg_max(payload, (start_lsn, seqval)) AS last_row
            FROM cards GROUP BY row_id, day
        ) GROUP BY row_id
    ) FULL JOIN (
        SELECT row_id, arg_max(payload, (start_lsn, seqval)) AS source FROM cards GROUP BY row_id
        HAVING arg_max(operation, (start_lsn, seqval)) <> 1
    ) USING (row_id)
),
customers AS (
    SELECT customer_id AS row_id, commit_ts::DATE AS day, start_lsn, seqval, operation, ROW(full_name, email, phone, address, city, state_code) AS payload
    FROM customer_log WHERE operation <> 3
),
customers_issues AS (
    SELECT 'customers' AS table_name, row_id, held, source FROM (
        SELECT row_id, arg_max(last_row, day) FILTER (WHERE NOT (first_op = 2 AND last_op = 1)) AS held FROM (
            SELECT row_id, day, arg_min(operation, (start_lsn, seqval)) AS first_op, arg_max(operation, (start_lsn, seqval)) AS last_op,
                   arg_max(payload, (start_lsn, seqval)) AS last_row
            FROM customers GROUP BY row_id, day
        ) GROUP BY row_id
    ) FULL JOIN (
        SELECT row_id, arg_max(payload, (start_lsn, seqval)) AS source FROM customers GROUP BY row_id
        HAVING arg_max(operation, (start_lsn, seqval)) <> 1
    ) USING (row_id)
)
SELECT table_name, row_id,
       CASE WHEN source IS NULL THEN 'deleted_at_source' WHEN held IS NULL THEN 'missing' ELSE 'stale' END AS issue
FROM (SELECT table_name, row_id, held::VARCHAR AS held, source::VARCHAR AS source FROM transactions_issues
      UNION ALL SELECT table_name, row_id, held::VARCHAR, source::VARCHAR FROM cards_issues
      UNION ALL SELECT table_name, row_id, held::VARCHAR, source::VARCHAR FROM customers_issues)
WHERE held IS DISTINCT FROM source
