-- Spells of one owner per card: consecutive card versions with the same customer_id (NULL equal to NULL).
WITH marked AS (
    SELECT card_id, customer_id, valid_from, valid_to,
           CASE WHEN lag(valid_from) OVER (PARTITION BY card_id ORDER BY valid_from) IS NULL THEN 1
                WHEN customer_id IS NOT DISTINCT FROM lag(customer_id) OVER (PARTITION BY card_id ORDER BY valid_from) THEN 0
                ELSE 1 END AS starts
    FROM dim_cards_scd2
),
spells AS (
    SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING) AS spell
    FROM marked
)
SELECT card_id, CAST(spell AS INTEGER) AS spell, any_value(customer_id) AS customer_id,
       min(valid_from) AS held_from, arg_max_null(valid_to, valid_from) AS held_to, count(*) AS versions
FROM spells
GROUP BY card_id, spell
