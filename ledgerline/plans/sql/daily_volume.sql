-- Rows in the 24 hours ending at the month's latest event time (0 for the NULL month).
WITH f AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, event_ts FROM fct_transactions),
m AS (SELECT month, max(event_ts) AS latest FROM f GROUP BY month)
SELECT m.month,
       (SELECT count(*) FROM f WHERE f.month = m.month
           AND f.event_ts > m.latest - INTERVAL 1 DAY AND f.event_ts <= m.latest) AS daily_volume
FROM m
