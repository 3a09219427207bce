-- rank() - 1 is the number of customers with a smaller value.
WITH bought AS (
    SELECT customer_id, max(event_ts) AS last_purchase, count(*) AS purchases, coalesce(sum(amount), 0) AS total_amount
    FROM fct_transactions WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND upper(status) = 'APPROVED' GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ()
FROM bought
