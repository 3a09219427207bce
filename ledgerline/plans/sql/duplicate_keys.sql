-- Transactions that closed version bounds multiply: one copy per card version that touches the event,
-- times the versions of its owner that do (at least one).
WITH copies AS (
    SELECT t.transaction_id,
           (SELECT count(*) FROM dim_customers_scd2 o WHERE o.customer_id = v.customer_id
            AND o.valid_from <= t.event_ts AND (o.valid_to IS NULL OR o.valid_to >= t.event_ts)) AS owner_versions
    FROM curated_transactions t JOIN dim_cards_scd2 v USING (card_id)
    WHERE v.valid_from <= t.event_ts AND (v.valid_to IS NULL OR v.valid_to >= t.event_ts)
)
SELECT transaction_id, sum(greatest(owner_versions, 1))::BIGINT AS copies
FROM copies WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING sum(greatest(owner_versions, 1)) > 1
