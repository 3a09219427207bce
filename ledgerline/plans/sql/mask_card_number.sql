-- Card numbers served to role PBI_READER: a fixed prefix and the last four characters.
SELECT card_id, valid_from, 'XXXX-XXXX-XXXX-' || right(card_number, 4) AS card_number
FROM dim_cards_scd2
