-- Exact matches first, then the smallest merchant whose cleaned text is the same.
WITH codes AS (
    SELECT *, trim(regexp_replace(lower(split_part(merchant, '*', 1)), '[ \t\r\n]+', ' ', 'g')) AS cleaned FROM merchant_codes
),
texts AS (
    SELECT merchant, count(*) AS txn_count, trim(regexp_replace(lower(split_part(merchant, '*', 1)), '[ \t\r\n]+', ' ', 'g')) AS cleaned
    FROM curated_transactions WHERE merchant IS NOT NULL GROUP BY merchant
),
named AS (SELECT cleaned, min(merchant) AS merchant FROM codes WHERE cleaned <> '' GROUP BY cleaned)
SELECT t.merchant, t.txn_count, m.merchant AS matched_merchant, m.mcc, m.category,
       CASE WHEN e.merchant IS NOT NULL THEN 'exact' WHEN n.merchant IS NOT NULL THEN 'cleaned' ELSE 'none' END AS match_kind
FROM texts t
LEFT JOIN merchant_codes e ON e.merchant = t.merchant
LEFT JOIN named n ON n.cleaned = t.cleaned
LEFT JOIN merchant_codes m ON m.merchant = coalesce(e.merchant, n.merchant)
