-- Current cards, and those whose number is served masked to role PBI_READER.
SELECT count(*) AS current_cards, count(card_number) AS masked_cards
FROM dim_cards_scd2
WHERE is_current
