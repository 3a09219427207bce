-- Current customers whose non-NULL email is not text, one @, text, a dot and text.
SELECT customer_id, email
FROM dim_customers_scd2
WHERE is_current AND email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+[.][^@]+')
