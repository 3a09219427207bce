"""Time arithmetic on zone-less (wall-clock UTC) timestamps.

Everything here is independent of ``spark.sql.session.timeZone``: intervals
are measured with ``timestamp_diff`` on the zone-less values themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def ts_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal; passed as text, so the session's time zone cannot shift it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as bigint."""
    return F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), F.col(col) if isinstance(col, str) else col)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond fraction, as double."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def minutes_floor(col: Column | str) -> Column:
    """Whole minutes since the epoch, rounding down (the timestamp cut to the minute)."""
    return F.floor(epoch_micros(col) / F.lit(60_000_000)).cast("bigint")


def month_start(col: Column | str) -> Column:
    """First date of the month of a timestamp; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def as_utc_instant(col: Column | str) -> Column:
    """Read a zone-less wall-clock value as a UTC instant (zoned timestamp)."""
    return F.timestamp_micros(epoch_micros(col))
