"""Surrogate keys for dimension versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import epoch_micros


def surrogate_key(natural_key: Column | str, valid_from: Column | str) -> Column:
    """64-bit key of one dimension version.

    MD5 of ``<natural key>|<epoch microseconds of valid_from>``; its first 15
    hex digits read as a base-16 integer, which always fits a signed bigint.
    Deterministic, so facts and dimensions stamped in different jobs agree.
    """
    key = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    text = F.concat(key.cast("string"), F.lit("|"), epoch_micros(valid_from).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
