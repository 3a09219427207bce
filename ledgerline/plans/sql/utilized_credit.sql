-- Fact amount over the sum of current card limits per product, each side summed on its own.
WITH spent AS (
    SELECT p.product, sum(f.amount) AS total_amount
    FROM fct_transactions f LEFT JOIN card_products p ON f.card_id = p.card_id
    GROUP BY p.product
),
limits AS (
    SELECT p.product, sum(d.credit_limit) AS limit_sum
    FROM dim_cards_scd2 d LEFT JOIN card_products p ON d.card_id = p.card_id
    WHERE d.is_current
    GROUP BY p.product
)
SELECT coalesce(s.product, l.product) AS product,
       CAST(s.total_amount AS DECIMAL(28, 2)) AS total_amount,
       CAST(l.limit_sum AS DECIMAL(28, 2)) AS limit_sum,
       CASE WHEN l.limit_sum <> 0 THEN CAST(s.total_amount AS DOUBLE) / CAST(l.limit_sum AS DOUBLE) END AS utilized_credit
FROM spent s FULL OUTER JOIN limits l ON s.product IS NOT DISTINCT FROM l.product
