-- The dimension with four columns blanked for customers whose last change is a delete.
WITH gone AS (
    SELECT customer_id FROM customer_log WHERE operation <> 3
    GROUP BY customer_id HAVING arg_max(operation, (start_lsn, seqval)) = 1
)
SELECT d.customer_id, CASE WHEN g.customer_id IS NULL THEN full_name END AS full_name, CASE WHEN g.customer_id IS NULL THEN email END AS email,
       CASE WHEN g.customer_id IS NULL THEN phone END AS phone, CASE WHEN g.customer_id IS NULL THEN address END AS address,
       city, state_code, valid_from, valid_to, is_current
FROM dim_customers_scd2 d LEFT JOIN gone g ON g.customer_id = d.customer_id
