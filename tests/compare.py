"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["txn_log", "card_log", "customer_log", "bronze_txns", "bronze_cards",
          "bronze_customers", "customer_profiles", "card_products", "merchant_codes",
          "state_regions", "run_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places); else a short report."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return (f"row counts differ: spark {len(a)} vs reference {len(b)}; "
                f"only spark {list(sa - sb)[:limit]}; only reference {list(sb - sa)[:limit]}")
    bad = []
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-6))
                or p == q for p, q in zip(x, y))
            if not close:
                bad.append((x, y))
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None


def compare_job(spark, job, data_dir: str, sql: str) -> str | None:
    df = job(spark, data_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = duck(data_dir).execute(sql).fetchall()
    return diff(spark_rows, duck_rows)
