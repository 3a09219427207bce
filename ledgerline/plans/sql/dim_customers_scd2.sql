-- Customer type 2 dimension.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY _file DESC, _row DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM bronze_customers WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL
),
versions AS (
    SELECT customer_id, full_name, email, phone, address, city, state_code, landed_at AS valid_from,
           lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
    FROM ranked WHERE rn = 1
)
SELECT *, valid_to IS NULL AS is_current FROM versions
