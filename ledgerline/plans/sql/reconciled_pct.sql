-- Curated transactions with a fact row of the same id, amount and status (NULL equal to NULL).
WITH c AS (SELECT * FROM curated_transactions WHERE transaction_id IS NOT NULL),
hit AS (
    SELECT count(*) AS n FROM c
    WHERE EXISTS (SELECT 1 FROM fct_transactions f
                  WHERE f.transaction_id = c.transaction_id
                    AND f.amount IS NOT DISTINCT FROM c.amount
                    AND f.status IS NOT DISTINCT FROM c.status)
)
SELECT (SELECT count(*) FROM c) AS curated_rows, hit.n AS reconciled_rows,
       CASE WHEN (SELECT count(*) FROM c) > 0 THEN hit.n / (SELECT count(*) FROM c) END AS reconciled_pct
FROM hit
