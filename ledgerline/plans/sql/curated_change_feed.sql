-- Change rows of curated customers between reads at 2024-04-01 and 2024-05-01.
WITH old_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, _file DESC, _row DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM bronze_customers
    WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL AND landed_at <= TIMESTAMP '2024-04-01 00:00:00'
),
old AS (SELECT customer_id, full_name, email, phone, address, city, state_code, landed_at FROM old_ranked WHERE rn = 1),
new_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, _file DESC, _row DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM bronze_customers
    WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL AND landed_at <= TIMESTAMP '2024-05-01 00:00:00'
),
new AS (SELECT customer_id, full_name, email, phone, address, city, state_code, landed_at FROM new_ranked WHERE rn = 1)
SELECT n.customer_id, n.full_name, n.email, n.phone, n.address, n.city, n.state_code, n.landed_at, 'INSERT' AS action, false AS is_update
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.phone, o.address, o.city, o.state_code, o.landed_at, 'DELETE' AS action, false AS is_update
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE n.customer_id IS NULL
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.phone, o.address, o.city, o.state_code, o.landed_at, 'DELETE' AS action, true AS is_update
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NOT NULL AND n.customer_id IS NOT NULL AND (o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone OR o.address IS DISTINCT FROM n.address OR o.city IS DISTINCT FROM n.city OR o.state_code IS DISTINCT FROM n.state_code OR o.landed_at IS DISTINCT FROM n.landed_at)
UNION ALL
SELECT n.customer_id, n.full_name, n.email, n.phone, n.address, n.city, n.state_code, n.landed_at, 'INSERT' AS action, true AS is_update
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NOT NULL AND n.customer_id IS NOT NULL AND (o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone OR o.address IS DISTINCT FROM n.address OR o.city IS DISTINCT FROM n.city OR o.state_code IS DISTINCT FROM n.state_code OR o.landed_at IS DISTINCT FROM n.landed_at)
