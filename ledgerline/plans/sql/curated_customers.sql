-- Latest landed row per customer; NULL landing times become the merge time.
WITH stamped AS (
    SELECT customer_id, full_name, email, phone, address, city, state_code, coalesce(landed_at, TIMESTAMP '2024-07-01 00:00:00') AS landed_at, _file, _row
    FROM bronze_customers
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, _file DESC, _row DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM stamped WHERE customer_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM stamped WHERE customer_id IS NULL
