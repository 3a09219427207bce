-- Amount of the month's top merchant categories (ties summed) and its share of the month's total.
WITH f AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, c.mcc, f.amount
    FROM fct_transactions f LEFT JOIN merchant_codes c ON f.merchant = c.merchant
),
cat AS (SELECT month, mcc, sum(amount) AS amt FROM f GROUP BY month, mcc),
top AS (SELECT month, max(amt) AS top FROM cat GROUP BY month),
tot AS (SELECT month, sum(amount) AS total FROM f GROUP BY month)
SELECT tot.month,
       (SELECT sum(amt) FROM cat WHERE cat.month IS NOT DISTINCT FROM tot.month AND cat.amt = top.top) AS top_amount,
       CASE WHEN tot.total <> 0 THEN
           CAST((SELECT sum(amt) FROM cat WHERE cat.month IS NOT DISTINCT FROM tot.month AND cat.amt = top.top) AS DOUBLE)
           / CAST(tot.total AS DOUBLE) END AS mcc_concentration
FROM tot JOIN top ON tot.month IS NOT DISTINCT FROM top.month
