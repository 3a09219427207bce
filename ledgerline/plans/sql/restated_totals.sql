-- Every report is built in full from the rows landed by then, then compared with the day before.
WITH known AS (SELECT *, landed_at::DATE AS landed_on FROM bronze_txns WHERE transaction_id IS NOT NULL AND landed_at IS NOT NULL),
days AS (SELECT unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY))::DATE AS report_date FROM known),
newest AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, landed_on ORDER BY landed_at DESC, _file DESC, _row DESC, card_id DESC NULLS LAST, merchant DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
    FROM known
),
spans AS (
    SELECT *, lead(landed_on) OVER (PARTITION BY transaction_id ORDER BY landed_on) AS replaced_on FROM newest WHERE rn = 1
),
reports AS (
    SELECT event_ts::DATE AS event_date, report_date, count(*) AS txn_count, sum(amount) AS total_amount, sum(amount) FILTER (WHERE upper(status) = 'APPROVED') AS approved_amount
    FROM days JOIN spans ON landed_on <= report_date AND (replaced_on IS NULL OR report_date < replaced_on)
    WHERE event_ts IS NOT NULL GROUP BY ALL
),
every_day AS (
    SELECT event_date, report_date, coalesce(txn_count, 0) AS txn_count, total_amount, approved_amount
    FROM (SELECT DISTINCT event_date FROM reports) CROSS JOIN days LEFT JOIN reports USING (event_date, report_date)
),
compared AS (
    SELECT *, lag(txn_count, 1, 0) OVER w AS c, lag(total_amount) OVER w AS t, lag(approved_amount) OVER w AS a
    FROM every_day WINDOW w AS (PARTITION BY event_date ORDER BY report_date)
)
SELECT event_date, report_date, txn_count, total_amount, approved_amount, coalesce(total_amount, 0) - coalesce(t, 0) AS amount_change
FROM compared WHERE txn_count <> c OR total_amount IS DISTINCT FROM t OR approved_amount IS DISTINCT FROM a
