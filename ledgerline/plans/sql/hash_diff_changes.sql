-- MD5 of each customer version's six attributes, and whether it changed from the key's previous version.
WITH h AS (
    SELECT customer_id, valid_from,
           md5(full_name || '|' || email || '|' || phone || '|' || address || '|' || city || '|' || state_code) AS row_hash
    FROM snapshot_customers
)
SELECT customer_id, valid_from, row_hash,
       CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 THEN true
            ELSE row_hash <> lag(row_hash) OVER (PARTITION BY customer_id ORDER BY valid_from) END AS changed
FROM h
