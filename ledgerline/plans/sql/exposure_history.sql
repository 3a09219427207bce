-- Every day joined with the versions valid at the midnight that ends it.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(valid_from AS DATE)), max(CAST(valid_from AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM dim_cards_scd2
),
sums AS (
    SELECT d.day, p.product, count(*) AS cards, sum(c.credit_limit) AS limit_amount, sum(c.credit_limit - c.available_limit) AS used_amount
    FROM days d
    JOIN dim_cards_scd2 c ON c.valid_from <= d.day + INTERVAL 1 DAY AND (c.valid_to IS NULL OR c.valid_to > d.day + INTERVAL 1 DAY)
    LEFT JOIN card_products p ON p.card_id = c.card_id
    GROUP BY d.day, p.product
)
SELECT *, CAST(used_amount AS DOUBLE) / CAST(nullif(limit_amount, 0) AS DOUBLE) AS leverage FROM sums
