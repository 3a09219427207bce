-- Count and amount per event day, stored status, merchant category and card brand.
SELECT CAST(f.event_ts AS DATE) AS day, f.status, m.mcc, p.brand,
       count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(28, 2)) AS total_amount
FROM fct_transactions f
LEFT JOIN merchant_codes m ON f.merchant = m.merchant
LEFT JOIN card_products p ON f.card_id = p.card_id
GROUP BY 1, 2, 3, 4
