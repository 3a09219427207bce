-- Every fact measure per month of event time and card brand, each on the group's rows only.
WITH f AS (
    SELECT CAST(date_trunc('month', t.event_ts) AS DATE) AS month, p.brand, m.mcc,
           t.amount, upper(t.status) AS st, t.event_ts, t.landed_at
    FROM fct_transactions t
    LEFT JOIN card_products p ON t.card_id = p.card_id
    LEFT JOIN merchant_codes m ON t.merchant = m.merchant
),
g AS (
    SELECT month, brand, sum(amount) AS total, count(*) AS n,
           sum(amount) FILTER (WHERE st = 'APPROVED') AS approved,
           sum(amount) FILTER (WHERE st = 'CHARGEBACK') AS chargeback,
           count(*) FILTER (WHERE st = 'CHARGEBACK') AS reversed,
           max(event_ts) AS latest_event, max(landed_at) AS latest_landed
    FROM f GROUP BY month, brand
),
cat AS (SELECT month, brand, mcc, sum(amount) AS amt FROM f GROUP BY month, brand, mcc),
top AS (
    SELECT c.month, c.brand, sum(c.amt) AS top_amount
    FROM cat c
    JOIN (SELECT month, brand, max(amt) AS top FROM cat GROUP BY month, brand) x
      ON c.month IS NOT DISTINCT FROM x.month AND c.brand IS NOT DISTINCT FROM x.brand AND c.amt = x.top
    GROUP BY c.month, c.brand
),
vol AS (
    SELECT g.month, g.brand, count(f.event_ts) AS daily_volume
    FROM g LEFT JOIN f
      ON f.month IS NOT DISTINCT FROM g.month AND f.brand IS NOT DISTINCT FROM g.brand
     AND f.event_ts > g.latest_event - INTERVAL 1 DAY AND f.event_ts <= g.latest_event
    GROUP BY g.month, g.brand
)
SELECT g.month, g.brand,
       CAST(g.total AS DECIMAL(28, 2)) AS total_amount,
       g.n AS transaction_count,
       CAST(g.total AS DOUBLE) / g.n AS average_ticket,
       CAST(g.approved AS DECIMAL(28, 2)) AS approved_amount,
       CASE WHEN g.total <> 0 THEN CAST(g.approved AS DOUBLE) / CAST(g.total AS DOUBLE) END AS approval_rate,
       CAST(g.chargeback AS DECIMAL(28, 2)) AS chargeback_amount,
       CAST(coalesce(g.approved - g.chargeback, g.approved, -g.chargeback) AS DECIMAL(29, 2)) AS net_amount,
       CAST(g.reversed AS DOUBLE) / g.n AS reversal_rate,
       v.daily_volume,
       CASE WHEN g.total <> 0 THEN CAST(t.top_amount AS DOUBLE) / CAST(g.total AS DOUBLE) END AS mcc_concentration,
       date_diff('minute', date_trunc('minute', g.latest_event), date_trunc('minute', g.latest_landed)) AS latency_min
FROM g
LEFT JOIN top t ON g.month IS NOT DISTINCT FROM t.month AND g.brand IS NOT DISTINCT FROM t.brand
LEFT JOIN vol v ON g.month IS NOT DISTINCT FROM v.month AND g.brand IS NOT DISTINCT FROM v.brand
