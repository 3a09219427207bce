"""Helpers to build small DataFrames for operator tests."""

import datetime as dt
from decimal import Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def rows_of(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r)) \
        if order is None else out
