-- Customer dimension in the BI contract: hashed version key, text id, region, segment, masked document.
SELECT CAST('0x' || substr(md5(CAST(d.customer_id AS VARCHAR) || '|' || CAST(epoch_us(d.valid_from) AS VARCHAR)), 1, 15) AS BIGINT) AS customer_sk,
       CAST(d.customer_id AS VARCHAR) AS customer_id, d.full_name, r.region, d.state_code AS state, d.city,
       p.segment, '***' || right(p.document_number, 3) AS masked_document, d.is_current,
       timezone('UTC', d.valid_from) AS valid_from, timezone('UTC', d.valid_to) AS valid_to
FROM dim_customers_scd2 d
LEFT JOIN state_regions r ON d.state_code = r.state_code
LEFT JOIN customer_profiles p ON d.customer_id = p.customer_id
