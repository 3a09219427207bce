-- Rows, newest landing, its age in whole minutes (rounded down) at 2024-07-01 and an alert flag per bronze table.
WITH t AS (
    SELECT 'bronze_txns' AS table_name, count(*) AS row_count, max(landed_at) AS newest_landed_at FROM bronze_txns
    UNION ALL
    SELECT 'bronze_cards', count(*), max(landed_at) FROM bronze_cards
    UNION ALL
    SELECT 'bronze_customers', count(*), max(landed_at) FROM bronze_customers
),
aged AS (
    SELECT *, CAST(floor(date_diff('microsecond', newest_landed_at, TIMESTAMP '2024-07-01 00:00:00') / 60e6) AS BIGINT) AS age_minutes
    FROM t
)
SELECT table_name, row_count, newest_landed_at, age_minutes,
       newest_landed_at IS NULL OR age_minutes > 60 AS alert
FROM aged
