-- Current customers with their current cards as served to role DW_ANALYST; customers without cards kept.
SELECT cu.customer_id, cu.full_name, cu.state_code, c.card_id,
       'XXXX-XXXX-XXXX-' || right(c.card_number, 4) AS masked_pan, c.status AS card_status,
       c.credit_limit, c.available_limit
FROM dim_customers_scd2 cu
LEFT JOIN dim_cards_scd2 c ON c.customer_id = cu.customer_id AND c.is_current
WHERE cu.is_current
