-- Range windows over each card's transactions; those of the same moment are excluded with the row itself.
SELECT transaction_id, card_id, event_ts, count(*) OVER recent AS txns_24h, sum(amount) OVER recent AS amount_24h,
       avg(amount::DOUBLE) OVER usual AS usual_amount, amount::DOUBLE / nullif(avg(amount::DOUBLE) OVER usual, 0) AS amount_ratio,
       (epoch_us(event_ts) - epoch_us(max(event_ts) OVER ever)) / 1e6 AS idle_s,
       CASE WHEN merchant IS NOT NULL THEN event_ts = min(event_ts) OVER (PARTITION BY card_id, merchant) END AS new_merchant
FROM curated_transactions WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW recent AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       usual AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       ever AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
