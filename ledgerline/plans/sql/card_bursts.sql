-- Runs of a card's transactions without a gap of more than ten minutes.
WITH txns AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY card_id ORDER BY event_ts) AS gap
    FROM curated_transactions WHERE card_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN gap <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY card_id ORDER BY event_ts) AS run FROM txns
)
SELECT card_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS txn_count, sum(amount) AS total_amount
FROM numbered GROUP BY card_id, run HAVING count(*) > 1
