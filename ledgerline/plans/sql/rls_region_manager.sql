-- Fact rows of customers whose current region is Sudeste.
SELECT f.*
FROM fct_transactions f
WHERE f.customer_id IN (
    SELECT d.customer_id FROM dim_customers_scd2 d JOIN state_regions r ON d.state_code = r.state_code
    WHERE d.is_current AND r.region = 'Sudeste')
