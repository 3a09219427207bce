-- Before and after of every change side by side; one row for each column in which they differ.
WITH customers AS (
    SELECT coalesce(n.customer_id, o.customer_id) AS row_id, coalesce(n.start_lsn, o.start_lsn) AS start_lsn, coalesce(n.seqval, o.seqval) AS seqval,
           coalesce(n.commit_ts, o.commit_ts) AS changed_at, CASE WHEN o.operation IS NULL THEN 'insert' WHEN n.operation IS NULL THEN 'delete' ELSE 'update' END AS action,
           unnest([{'c': 'full_name', 'o': o.full_name, 'n': n.full_name}, {'c': 'email', 'o': o.email, 'n': n.email},
                   {'c': 'phone', 'o': o.phone, 'n': n.phone}, {'c': 'address', 'o': o.address, 'n': n.address},
                   {'c': 'city', 'o': o.city, 'n': n.city}, {'c': 'state_code', 'o': o.state_code, 'n': n.state_code}]) AS v
    FROM (SELECT * FROM customer_log WHERE operation IN (1, 3)) o
    FULL JOIN (SELECT * FROM customer_log WHERE operation IN (2, 4)) n ON o.start_lsn = n.start_lsn AND o.seqval = n.seqval
),
cards AS (
    SELECT coalesce(n.card_id, o.card_id) AS row_id, coalesce(n.start_lsn, o.start_lsn) AS start_lsn, coalesce(n.seqval, o.seqval) AS seqval,
           coalesce(n.commit_ts, o.commit_ts) AS changed_at, CASE WHEN o.operation IS NULL THEN 'insert' WHEN n.operation IS NULL THEN 'delete' ELSE 'update' END AS action,
           unnest([{'c': 'customer_id', 'o': o.customer_id::VARCHAR, 'n': n.customer_id::VARCHAR}, {'c': 'card_number', 'o': o.card_number, 'n': n.card_number},
                   {'c': 'status', 'o': o.status, 'n': n.status}, {'c': 'credit_limit', 'o': o.credit_limit::VARCHAR, 'n': n.credit_limit::VARCHAR},
                   {'c': 'available_limit', 'o': o.available_limit::VARCHAR, 'n': n.available_limit::VARCHAR}]) AS v
    FROM (SELECT * FROM card_log WHERE operation IN (1, 3)) o
    FULL JOIN (SELECT * FROM card_log WHERE operation IN (2, 4)) n ON o.start_lsn = n.start_lsn AND o.seqval = n.seqval
)
SELECT 'customers' AS table_name, row_id, start_lsn, seqval, changed_at, action, v.c AS column_name, v.o AS old_value, v.n AS new_value
FROM customers WHERE v.o IS DISTINCT FROM v.n
UNION ALL
SELECT 'cards', row_id, start_lsn, seqval, changed_at, action, v.c,
       CASE v.c WHEN 'card_number' THEN 'XXXX-XXXX-XXXX-' || right(v.o, 4) ELSE v.o END, CASE v.c WHEN 'card_number' THEN 'XXXX-XXXX-XXXX-' || right(v.n, 4) ELSE v.n END
FROM cards WHERE v.o IS DISTINCT FROM v.n
