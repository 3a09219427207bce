-- Last state and first chargeback of each transaction, then totals by month and age.
WITH changes AS (SELECT * FROM txn_log WHERE operation <> 3),
last AS (SELECT transaction_id, arg_max(amount, (start_lsn, seqval)) AS amount, arg_max(event_ts, (start_lsn, seqval)) AS event_ts FROM changes GROUP BY 1),
hits AS (SELECT transaction_id, arg_min(commit_ts, (start_lsn, seqval)) AS hit_at FROM changes WHERE upper(status) = 'CHARGEBACK' GROUP BY 1),
each AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS purchase_month, amount,
           CAST(floor(epoch_us(hit_at - event_ts) / 86400000000) AS INTEGER) AS age_days
    FROM last LEFT JOIN hits USING (transaction_id)
),
months AS (SELECT purchase_month, sum(amount) AS total FROM each GROUP BY 1),
ages AS (SELECT purchase_month, age_days, count(*) AS chargebacks, sum(amount) AS amount FROM each WHERE age_days IS NOT NULL GROUP BY 1, 2)
SELECT a.purchase_month, a.age_days, a.chargebacks, a.amount, sum(b.amount) AS cumulative_amount,
       CAST(sum(b.amount) AS DOUBLE) / CAST(nullif(any_value(m.total), 0) AS DOUBLE) AS loss_rate
FROM ages a JOIN ages b ON b.purchase_month = a.purchase_month AND b.age_days <= a.age_days
JOIN months m ON m.purchase_month = a.purchase_month
GROUP BY a.purchase_month, a.age_days, a.chargebacks, a.amount
