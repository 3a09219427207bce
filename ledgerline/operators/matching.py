"""Matching free merchant texts to a table of known merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import lookup_join


def cleaned_merchant(text: Column) -> Column:
    """The text before an order descriptor (from the first asterisk), in lower case with single spaces; NULL if nothing is left."""
    name = F.btrim(F.regexp_replace(F.lower(F.substring_index(text, "*", 1)), r"[ \t\r\n]+", " "))
    return F.when(name != "", name)


def match_merchants(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """Each text (``merchant``) with the merchant it names, that one's codes, and how it matched.

    An exact match always wins over one between cleaned texts, where the smallest
    of several merchants is taken. Both steps are lookups on equal text.
    """
    found = F.struct(F.col("merchant").alias("matched_merchant"), "mcc", "category")
    exact = codes.select("merchant", found.alias("_exact"))
    by_name = codes.select(cleaned_merchant(F.col("merchant")).alias("_name"), found.alias("_found")) \
        .where("_name IS NOT NULL").groupBy("_name").agg(F.min("_found").alias("_cleaned"))
    rows = lookup_join(texts.withColumn("_name", cleaned_merchant(F.col("merchant"))), exact, "merchant")
    rows = lookup_join(rows, by_name, "_name")
    kind = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_cleaned").isNotNull(), "cleaned").otherwise("none")
    best = F.coalesce("_exact", "_cleaned")
    return rows.select(*texts.columns, *[best[c].alias(c) for c in ("matched_merchant", "mcc", "category")], kind.alias("match_kind"))
