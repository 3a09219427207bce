"""Column expressions shared by the operators: time arithmetic, masks, hashes, keys."""

from ledgerline.functions.keys import surrogate_key
from ledgerline.functions.text import (
    CARD_MASK_PREFIX,
    EMAIL_PATTERN,
    email_is_valid,
    hash_diff,
    mask_card_number,
    status_is,
)
from ledgerline.functions.timeexpr import (
    as_utc_instant,
    epoch_micros,
    minutes_floor,
    month_start,
    seconds_between,
    ts_literal,
)

__all__ = [
    "CARD_MASK_PREFIX", "EMAIL_PATTERN", "as_utc_instant", "email_is_valid", "epoch_micros",
    "hash_diff", "mask_card_number", "minutes_floor", "month_start", "seconds_between",
    "status_is", "surrogate_key", "ts_literal",
]
