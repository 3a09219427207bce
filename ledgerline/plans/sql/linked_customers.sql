-- Labels sink along shared values until nothing changes.
WITH RECURSIVE holds AS (
    SELECT DISTINCT h.customer_id, kind, value FROM (
        SELECT customer_id, 'email' AS kind, lower(trim(email)) AS value FROM dim_customers_scd2
        UNION ALL SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM dim_customers_scd2
        UNION ALL SELECT customer_id, 'document', regexp_replace(document_number, '[^0-9]', '', 'g') FROM customer_profiles
        UNION ALL SELECT customer_id, 'card', card_id::VARCHAR FROM dim_cards_scd2
    ) h SEMI JOIN dim_customers_scd2 c ON h.customer_id = c.customer_id WHERE value <> ''
),
hubs AS (SELECT kind, value, min(customer_id) AS hub FROM holds GROUP BY kind, value HAVING count(*) > 1),
links AS (SELECT DISTINCT customer_id AS a, hub AS b FROM holds JOIN hubs USING (kind, value)),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM dim_customers_scd2
    UNION SELECT r.customer_id, e.b FROM reached r JOIN edges e ON r.other = e.a
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
