-- Curated cards whose customer is not curated, and curated transactions whose card is not.
SELECT 'cards' AS child_table, c.card_id AS child_id, c.customer_id AS parent_id
FROM curated_cards c
WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM curated_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'transactions', t.transaction_id, t.card_id
FROM curated_transactions t
WHERE t.card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM curated_cards p WHERE p.card_id = t.card_id)
