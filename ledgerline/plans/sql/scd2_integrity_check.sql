-- Overlapping version pairs, keys with several open versions and empty intervals per dimension.
WITH rc AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY _file DESC, _row DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state_code DESC NULLS LAST) AS rn
    FROM bronze_customers WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL
),
dc AS (
    SELECT customer_id AS k, landed_at AS vf, lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS vt
    FROM rc WHERE rn = 1
),
rk AS (
    SELECT *, row_number() OVER (PARTITION BY card_id, landed_at ORDER BY _file DESC, _row DESC, customer_id DESC NULLS LAST, card_number DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, available_limit DESC NULLS LAST) AS rn
    FROM bronze_cards WHERE card_id IS NOT NULL AND landed_at IS NOT NULL
),
dk AS (
    SELECT card_id AS k, landed_at AS vf, lead(landed_at) OVER (PARTITION BY card_id ORDER BY landed_at) AS vt
    FROM rk WHERE rn = 1
),
dims AS (
    SELECT 'customers' AS dimension, * FROM dc UNION ALL SELECT 'cards', * FROM dk
),
numbered AS (SELECT *, row_number() OVER () AS id FROM dims),
pairs AS (
    SELECT a.dimension, count(*) AS n FROM numbered a JOIN numbered b
      ON a.dimension = b.dimension AND a.k = b.k AND a.id < b.id
     AND a.vf < coalesce(b.vt, TIMESTAMP '9999-12-31') AND b.vf < coalesce(a.vt, TIMESTAMP '9999-12-31')
     AND (a.vt IS NULL OR a.vt > a.vf) AND (b.vt IS NULL OR b.vt > b.vf)
    GROUP BY a.dimension
),
opens AS (
    SELECT dimension, count(*) FILTER (WHERE n_open > 1) AS m FROM (
        SELECT dimension, k, count(*) FILTER (WHERE vt IS NULL) AS n_open FROM dims GROUP BY dimension, k
    ) GROUP BY dimension
),
base AS (
    SELECT dimension, count(DISTINCT k) AS keys, count(*) AS versions,
           count(*) FILTER (WHERE vt <= vf) AS bad_intervals
    FROM dims GROUP BY dimension
)
SELECT b.dimension, b.keys::BIGINT AS keys, b.versions::BIGINT AS versions,
       coalesce(p.n, 0)::BIGINT AS overlapping_pairs, coalesce(o.m, 0)::BIGINT AS multi_open_keys,
       b.bad_intervals::BIGINT AS bad_intervals,
       coalesce(p.n, 0) = 0 AND coalesce(o.m, 0) = 0 AND b.bad_intervals = 0 AS passed
FROM base b LEFT JOIN pairs p USING (dimension) LEFT JOIN opens o USING (dimension)
