-- Fact rows above 10000 as seen by role ANALYST, which is not exempt from the rule.
SELECT transaction_id, card_id, customer_id, amount, currency, status, event_ts
FROM fct_transactions
WHERE amount > 10000.00
