"""Declared schemas of the warehouse tables.

Every layer reads with an explicit schema instead of inferring one, so a
landing file with a missing or extra column cannot silently change a table.
Money is decimal(18,2); times are wall-clock UTC without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Payload columns of the three source tables, in source order.
TXN_PAYLOAD = [
    ("transaction_id", T.LongType()), ("card_id", T.LongType()), ("merchant", T.StringType()),
    ("amount", MONEY), ("currency", T.StringType()), ("status", T.StringType()),
    ("event_ts", TS), ("created_at", TS), ("updated_at", TS),
]
CARD_PAYLOAD = [
    ("card_id", T.LongType()), ("customer_id", T.LongType()), ("card_number", T.StringType()),
    ("status", T.StringType()), ("credit_limit", MONEY), ("available_limit", MONEY),
    ("created_at", TS), ("updated_at", TS),
]
CUSTOMER_PAYLOAD = [
    ("customer_id", T.LongType()), ("full_name", T.StringType()), ("email", T.StringType()),
    ("phone", T.StringType()), ("address", T.StringType()), ("city", T.StringType()),
    ("state_code", T.StringType()), ("created_at", TS), ("updated_at", TS),
]

# Change-log header columns shared by the three logs.
LOG_HEADER = [
    ("start_lsn", T.StringType()), ("seqval", T.StringType()), ("operation", T.IntegerType()),
    ("update_mask", T.StringType()), ("commit_ts", TS),
]
LINEAGE = [("landed_at", TS), ("_file", T.StringType()), ("_row", T.LongType())]

TXN_LOG = _struct(*LOG_HEADER, *TXN_PAYLOAD)
CARD_LOG = _struct(*LOG_HEADER, *CARD_PAYLOAD)
CUSTOMER_LOG = _struct(*LOG_HEADER, *CUSTOMER_PAYLOAD)

# Bronze keeps the payload without created_at/updated_at, plus lineage.
BRONZE_TXNS = _struct(*TXN_PAYLOAD[:7], *LINEAGE)
BRONZE_CARDS = _struct(*CARD_PAYLOAD[:6], *LINEAGE)
BRONZE_CUSTOMERS = _struct(*CUSTOMER_PAYLOAD[:7], *LINEAGE)

CUSTOMER_PROFILES = _struct(("customer_id", T.LongType()), ("document_number", T.StringType()),
                            ("segment", T.StringType()), ("opened_on", T.DateType()))
CARD_PRODUCTS = _struct(("card_id", T.LongType()), ("product", T.StringType()),
                        ("brand", T.StringType()), ("bin", T.StringType()),
                        ("issued_on", T.DateType()))
MERCHANT_CODES = _struct(("merchant", T.StringType()), ("mcc", T.StringType()),
                         ("category", T.StringType()))
STATE_REGIONS = _struct(("state_code", T.StringType()), ("state_name", T.StringType()),
                        ("region", T.StringType()))
RUN_LOG = _struct(
    ("attempt_id", T.LongType()), ("dag_id", T.StringType()), ("task_id", T.StringType()),
    ("run_id", T.StringType()), ("layer", T.StringType()), ("env", T.StringType()),
    ("try_number", T.IntegerType()), ("state", T.StringType()), ("queued_at", TS),
    ("started_at", TS), ("ended_at", TS), ("rows_written", T.LongType()),
    ("error_message", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "txn_log": TXN_LOG,
    "card_log": CARD_LOG,
    "customer_log": CUSTOMER_LOG,
    "bronze_txns": BRONZE_TXNS,
    "bronze_cards": BRONZE_CARDS,
    "bronze_customers": BRONZE_CUSTOMERS,
    "customer_profiles": CUSTOMER_PROFILES,
    "card_products": CARD_PRODUCTS,
    "merchant_codes": MERCHANT_CODES,
    "state_regions": STATE_REGIONS,
    "run_log": RUN_LOG,
}

# Key and attribute lists per entity.
TXN_KEY, CARD_KEY, CUSTOMER_KEY = "transaction_id", "card_id", "customer_id"
TXN_ATTRS = [n for n, _ in TXN_PAYLOAD[1:7]]
CARD_ATTRS = [n for n, _ in CARD_PAYLOAD[1:6]]
CUSTOMER_ATTRS = [n for n, _ in CUSTOMER_PAYLOAD[1:7]]
