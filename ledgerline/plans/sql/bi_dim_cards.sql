-- Card dimension in the BI contract; the owner key is the customer version valid when the card version began.
SELECT CAST('0x' || substr(md5(CAST(c.card_id AS VARCHAR) || '|' || CAST(epoch_us(c.valid_from) AS VARCHAR)), 1, 15) AS BIGINT) AS card_sk,
       CAST(c.card_id AS VARCHAR) AS card_id,
       CAST('0x' || substr(md5(CAST(cu.customer_id AS VARCHAR) || '|' || CAST(epoch_us(cu.valid_from) AS VARCHAR)), 1, 15) AS BIGINT) AS customer_sk,
       p.product, CAST(c.credit_limit AS DOUBLE) AS limit_amount, c.status,
       'XXXX-XXXX-XXXX-' || right(c.card_number, 4) AS masked_pan, c.is_current,
       timezone('UTC', c.valid_from) AS valid_from, timezone('UTC', c.valid_to) AS valid_to
FROM dim_cards_scd2 c
LEFT JOIN dim_customers_scd2 cu ON c.customer_id = cu.customer_id
    AND cu.valid_from <= c.valid_from AND (cu.valid_to IS NULL OR c.valid_from < cu.valid_to)
LEFT JOIN card_products p ON c.card_id = p.card_id
