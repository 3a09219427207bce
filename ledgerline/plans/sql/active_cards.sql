-- Distinct cards with a current version per product, any status.
SELECT p.product, count(DISTINCT d.card_id) AS active_cards
FROM dim_cards_scd2 d LEFT JOIN card_products p ON d.card_id = p.card_id
WHERE d.is_current
GROUP BY p.product
