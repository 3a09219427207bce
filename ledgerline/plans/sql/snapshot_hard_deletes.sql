-- Card history kept by daily snapshots from 2024-03-02 to 2024-05-01 of the cards state replayed from
-- the change log (timestamp strategy on updated_at; a deleted card's open version closes at the run).
WITH runs AS (
    SELECT range AS j, TIMESTAMP '2024-03-02 00:00:00' + range * INTERVAL 1 DAY AS t FROM range(0, 61)
),
seen AS (
    SELECT r.j, r.t, c.*,
           row_number() OVER (PARTITION BY c.card_id, r.j ORDER BY c.start_lsn DESC, c.seqval DESC, c.operation DESC, c.customer_id DESC NULLS LAST, c.card_number DESC NULLS LAST, c.status DESC NULLS LAST, c.credit_limit DESC NULLS LAST, c.available_limit DESC NULLS LAST, c.created_at DESC NULLS LAST, c.updated_at DESC NULLS LAST) AS last_rank
    FROM runs r JOIN card_log c ON c.commit_ts <= r.t AND c.operation <> 3
),
state AS (
    SELECT j, t, card_id, customer_id, card_number, status, credit_limit, available_limit, updated_at,
           operation <> 1 AS present
    FROM seen WHERE last_rank = 1
),
segmented AS (
    SELECT *,
           present AND NOT coalesce(lag(present) OVER (PARTITION BY card_id ORDER BY j), false) AS seg_start,
           min(CASE WHEN NOT present THEN t END) OVER (PARTITION BY card_id ORDER BY j ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_absent
    FROM state
),
numbered AS (
    SELECT *, sum(CAST(seg_start AS INTEGER)) OVER (PARTITION BY card_id ORDER BY j ROWS UNBOUNDED PRECEDING) AS seg
    FROM segmented
),
live AS (
    SELECT *,
           first_value(updated_at) OVER (PARTITION BY card_id, seg ORDER BY j) AS opened_with,
           max(updated_at) OVER (PARTITION BY card_id, seg ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_updated_at
    FROM numbered WHERE present
),
versions AS (
    SELECT * FROM live
    WHERE seg_start OR (opened_with IS NOT NULL AND updated_at > open_updated_at)
)
SELECT card_id, customer_id, card_number, status, credit_limit, available_limit, updated_at,
       updated_at AS valid_from,
       coalesce(lead(updated_at) OVER (PARTITION BY card_id, seg ORDER BY j), next_absent) AS valid_to
FROM versions
