-- Limit, used credit and leverage per current card and per customer.
WITH cards AS (
    SELECT customer_id, card_id, credit_limit, credit_limit - available_limit AS used
    FROM dim_cards_scd2 WHERE is_current
),
both_levels AS (
    SELECT 'card' AS level, customer_id, card_id,
           CAST(credit_limit AS DECIMAL(28, 2)) AS limit_amount, CAST(used AS DECIMAL(29, 2)) AS used_amount
    FROM cards
    UNION ALL
    SELECT 'customer', customer_id, CAST(NULL AS BIGINT),
           CAST(sum(credit_limit) AS DECIMAL(28, 2)), CAST(sum(used) AS DECIMAL(29, 2))
    FROM cards GROUP BY customer_id
)
SELECT *, CASE WHEN limit_amount <> 0 THEN CAST(used_amount AS DOUBLE) / CAST(limit_amount AS DOUBLE) END AS leverage
FROM both_levels
