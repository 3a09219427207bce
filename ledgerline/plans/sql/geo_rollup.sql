-- Count and amount by region > state > city of the customer version valid at event time, with subtotals.
WITH rows AS (
    SELECT r.region, d.state_code AS state, d.city, f.amount
    FROM fct_transactions f
    LEFT JOIN dim_customers_scd2 d ON f.customer_id = d.customer_id
        AND f.event_ts >= d.valid_from AND (d.valid_to IS NULL OR f.event_ts < d.valid_to)
    LEFT JOIN state_regions r ON d.state_code = r.state_code
)
SELECT CAST(grouping(region) + grouping(state) + grouping(city) AS INTEGER) AS level,
       region, state, city, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM rows
GROUP BY ROLLUP (region, state, city)
