-- Inner joins on the surrogate keys of the dimension rows that pass the filters.
SELECT c.segment, k.product, count(*) AS txn_count, sum(f.amount) AS total_amount,
       sum(f.amount) FILTER (WHERE upper(f.status) = 'APPROVED') AS approved_amount
FROM bi_fct_transactions f
JOIN bi_dim_customers c ON c.customer_sk = f.customer_sk AND c.is_current AND c.region = 'Sudeste'
JOIN bi_dim_cards k ON k.card_sk = f.card_sk AND k.is_current
GROUP BY c.segment, k.product
