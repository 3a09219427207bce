-- Each measure per customer first, then one full list of customers decides the slices.
WITH people AS (
    SELECT d.customer_id, r.region, p.segment
    FROM dim_customers_scd2 d
    LEFT JOIN state_regions r ON r.state_code = d.state_code
    LEFT JOIN customer_profiles p ON p.customer_id = d.customer_id
    WHERE d.is_current
),
parts AS (
    SELECT region, segment, 1 AS customers, 0 AS cards, NULL AS credit_limit, NULL AS amount FROM people
    UNION ALL
    SELECT p.region, p.segment, 0, 1, c.credit_limit, NULL
    FROM dim_cards_scd2 c LEFT JOIN people p ON p.customer_id = c.customer_id WHERE c.is_current
    UNION ALL
    SELECT p.region, p.segment, 0, 0, NULL, f.amount FROM fct_transactions f LEFT JOIN people p ON p.customer_id = f.customer_id
),
sums AS (
    SELECT region, segment, sum(customers) AS active_customers, sum(cards) AS active_cards,
           sum(credit_limit) AS limit_sum, sum(amount) AS total_amount
    FROM parts GROUP BY region, segment
)
SELECT *, CAST(total_amount AS DOUBLE) / CAST(nullif(limit_sum, 0) AS DOUBLE) AS utilized_credit,
       CAST(total_amount AS DOUBLE) / nullif(active_customers, 0) AS avg_per_customer
FROM sums
