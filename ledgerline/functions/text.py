"""Text expressions: status tests, card-number mask, email format, row hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that may read card numbers in clear.
CLEAR_PAN_ROLES = ("PCI_READER", "ACCOUNTADMIN")
# Prefix that replaces all but the last four characters of a served card number.
CARD_MASK_PREFIX = "XXXX-XXXX-XXXX-"
# Whole-value email format: text, one @, text, a literal dot, text.
EMAIL_PATTERN = r"^[^@]+@[^@]+[.][^@]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def status_is(col: Column | str, word: str) -> Column:
    """True when the status, upper-cased, equals ``word`` exactly (no trimming)."""
    return F.upper(_c(col)) == F.lit(word.upper())


def mask_card_number(col: Column | str, role: str) -> Column:
    """Serve a card number to ``role``: clear for privileged roles, else masked.

    The mask keeps the last four characters whatever the stored length; a NULL
    number stays NULL because ``concat`` propagates NULL. The role is a Python
    value, so Catalyst folds the branch away.
    """
    c = _c(col)
    if role in CLEAR_PAN_ROLES:
        return c
    return F.concat(F.lit(CARD_MASK_PREFIX), F.right(c, F.lit(4)))


def email_is_valid(col: Column | str) -> Column:
    """Whole-value match of the email format; NULL for a NULL email."""
    return _c(col).rlike(EMAIL_PATTERN)


def hash_diff(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``; NULL if any value is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c).cast("string"))
    return F.md5(F.concat(*parts))
