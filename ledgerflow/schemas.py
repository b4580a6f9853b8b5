"""Declared table layouts.

Source tables are the operational database's shape (decimal money, bigint ids,
upper-case names at source, lower case here).  Analytical tables are the
conformed shape the dashboards and the model read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Analytical tables: name -> ordered (column, type) pairs.
ANALYTICAL_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "transactions": [
        ("tx_id", T.LongType()), ("user_id", T.IntegerType()),
        ("merchant_id", T.IntegerType()), ("amount", T.DoubleType()),
        ("tx_time", T.TimestampNTZType()), ("status", T.StringType()),
        ("city", T.StringType()),
    ],
    "customers": [
        ("customer_id", T.IntegerType()), ("name", T.StringType()),
        ("age", T.IntegerType()), ("credit_limit", T.DoubleType()),
        ("risk_profile", T.StringType()), ("created_at", T.TimestampNTZType()),
    ],
    "merchants": [
        ("merchant_id", T.IntegerType()), ("merchant_name", T.StringType()),
        ("category", T.StringType()), ("risk_level", T.StringType()),
        ("city", T.StringType()), ("created_at", T.TimestampNTZType()),
    ],
    "accounts": [
        ("account_id", T.StringType()), ("customer_id", T.IntegerType()),
        ("account_type", T.StringType()), ("balance", T.DoubleType()),
        ("currency", T.StringType()), ("status", T.StringType()),
        ("opened_at", T.TimestampNTZType()),
    ],
}

ANALYTICAL_KEYS = {
    "transactions": "tx_id", "customers": "customer_id",
    "merchants": "merchant_id", "accounts": "account_id",
}


def analytical_schema(table: str) -> T.StructType:
    """The declared layout of an analytical table, PII columns tagged in their metadata."""
    tagged = PII_COLUMNS.get(table, set())
    return T.StructType([T.StructField(n, t, True, {"pii": True} if n in tagged else {})
                         for n, t in ANALYTICAL_COLUMNS[table]])


# Operational (source) transactions table, as the source database declares it.
SOURCE_TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("merchant_id", T.LongType(), True),
    T.StructField("amount", T.DecimalType(10, 2), True),
    T.StructField("tx_time", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
])

# Maximum text lengths declared by the source DDL (VARCHAR sizes).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "transactions": {"status": 20, "location": 50, "city": 50},
    "customers": {"name": 100, "risk_profile": 20},
    "merchants": {"merchant_name": 100, "category": 50, "risk_level": 20, "city": 50},
    "accounts": {"account_id": 20, "account_type": 20, "currency": 10, "status": 20},
}

# Fields a producer feed record carries, per feed, in declared order, with the
# kind of JSON value each must hold: int (JSON integer in int range), money
# (JSON number or plain decimal text), time (text yyyy-MM-dd HH:mm:ss) or text.
FEED_FIELDS: dict[str, list[tuple[str, str]]] = {
    "transactions": [("user_id", "int"), ("merchant_id", "int"), ("amount", "money"),
                     ("tx_time", "time"), ("status", "text"), ("location", "text")],
    "customers": [("name", "text"), ("age", "int"), ("credit_limit", "money"),
                  ("risk_profile", "text"), ("created_at", "time")],
    "merchants": [("merchant_name", "text"), ("category", "text"), ("risk_level", "text"),
                  ("city", "text"), ("created_at", "time")],
    "accounts": [("account_id", "text"), ("customer_id", "int"), ("account_type", "text"),
                 ("balance", "money"), ("currency", "text"), ("status", "text"),
                 ("opened_at", "time")],
}

# Feed fields that may be absent or null.
FEED_OPTIONAL: dict[str, set[str]] = {"transactions": {"location"}}

# Columns tagged as personal data, per analytical or source table.
PII_COLUMNS: dict[str, set[str]] = {
    "customers": {"name"},
    "bank_customers": {"name"},
    "transactions": {"user_id"},
    "bank_transactions": {"user_id"},
}
