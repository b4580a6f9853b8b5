"""Seeded table synthesis with the producer's distributions, at any size.

Each table is ``spark.range(n)`` and one projection.  Draws are hash based
(``xxhash64`` of seed, field and row id), so the same (n, seed, start) give the
same rows whatever the partitioning, and no value comes from the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = 2 ** 53

# Producer vocabularies: transaction cities and statuses (a status is drawn from
# these five with equal chance, so COMPLETED is three times as likely).
TX_CITIES = ["Singapore", "Kuala Lumpur", "Jakarta", "Bangkok", "Manila"]
TX_STATUS_DRAW = ["COMPLETED", "PENDING", "FLAGGED", "COMPLETED", "COMPLETED"]
# Customer credit limits and risk profiles.
CREDIT_LIMITS = [5000, 10000, 25000, 50000, 100000]
RISK_PROFILES = ["LOW", "MEDIUM", "HIGH"]
# Merchant categories and cities.
CATEGORIES = ["RETAIL", "GROCERY", "ENTERTAINMENT", "ONLINE_MKT", "LUXURY_GOODS", "GAMING"]
MERCHANT_CITIES = ["Singapore", "Kuala Lumpur", "Jakarta", "Bangkok"]
# Account types, currencies with weights 7:2:1, and non-frozen statuses with weights 8:1:1.
ACCOUNT_TYPES = ["SAVINGS", "CHECKING", "CREDIT"]
CURRENCIES = [("SGD", 0.7), ("USD", 0.2), ("MYR", 0.1)]
ACCOUNT_STATUSES = [("ACTIVE", 0.8), ("INACTIVE", 0.1), ("DORMANT", 0.1)]
FROZEN_SHARE = 0.02

# Invented name parts for synthetic customers (ten of each).
FIRST_NAMES = ["Arin", "Bexa", "Corin", "Dalu", "Elsa", "Faro", "Gilen", "Hana", "Ivo", "Juno"]
LAST_NAMES = ["Tanaka", "Ortiz", "Lindqvist", "Mensah", "Rao", "Novak", "Salleh", "Quinto", "Weber", "Yilmaz"]
# Invented shop names, three per category, in category order.
MERCHANT_NAMES = {
    "RETAIL": ["Harbor Outfitters", "Mosaic Mart", "Lumen Wear"],
    "GROCERY": ["Green Basket", "Daily Harvest", "Spice Lane"],
    "ENTERTAINMENT": ["Starlight Cinema", "Echo Hall", "Funhouse Park"],
    "ONLINE_MKT": ["ClickBazaar", "ShopNest", "CartWave"],
    "LUXURY_GOODS": ["Aurum House", "Velvet & Co", "Crown Atelier"],
    "GAMING": ["Pixel Den", "Level Up Lounge", "Dice Tower"],
}


def uniform(seed: int, field: str, id_col: str = "id") -> Column:
    """A uniform draw in [0, 1) fixed by seed, field name and row id."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), F.col(id_col))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def pick(values: list, u: Column) -> Column:
    """A uniform choice from ``values`` given a uniform draw."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted(choices: list[tuple[str, float]], u: Column) -> Column:
    """A weighted choice: walk the cumulative weights."""
    out, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w
        out = (F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value)))
    return out.otherwise(F.lit(choices[-1][0]))


def int_between(u: Column, lo: int, hi: int) -> Column:
    return (F.floor(u * (hi - lo + 1)) + lo).cast("int")


def cents_between(u: Column, lo: float, hi: float, precision: int = 10) -> Column:
    return F.round(F.lit(lo) + u * F.lit(hi - lo), 2).cast(f"decimal({precision},2)")


def _rows(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, int(n) + 1)


def _after(start: dt.datetime) -> Column:
    return F.timestamp_add("SECOND", F.col("id"), F.lit(start).cast("timestamp_ntz"))


def synth_transactions(spark: SparkSession, n: int, seed: int, start: dt.datetime) -> DataFrame:
    large = uniform(seed, "large") < 0.1
    amount = F.when(large, cents_between(uniform(seed, "amount"), 15000, 50000)) \
        .otherwise(cents_between(uniform(seed, "amount"), 10, 500))
    drawn = pick(TX_STATUS_DRAW, uniform(seed, "status"))
    return _rows(spark, n).select(
        F.col("id").alias("tx_id"), int_between(uniform(seed, "user"), 1, 50).alias("user_id"),
        int_between(uniform(seed, "merchant"), 1, 100).alias("merchant_id"), amount.alias("amount"),
        _after(start).alias("tx_time"),
        F.when(amount > 10000, F.lit("FLAGGED")).otherwise(drawn).alias("status"),
        pick(TX_CITIES, uniform(seed, "city")).alias("location"))


def synth_customers(spark: SparkSession, n: int, seed: int, start: dt.datetime) -> DataFrame:
    name = F.concat(pick(FIRST_NAMES, uniform(seed, "first")), F.lit(" "), pick(LAST_NAMES, uniform(seed, "last")))
    return _rows(spark, n).select(
        F.col("id").cast("int").alias("customer_id"), name.alias("name"),
        int_between(uniform(seed, "age"), 18, 75).alias("age"),
        pick(CREDIT_LIMITS, uniform(seed, "limit")).cast("decimal(10,2)").alias("credit_limit"),
        pick(RISK_PROFILES, uniform(seed, "risk")).alias("risk_profile"),
        _after(start).alias("created_at"))


def synth_merchants(spark: SparkSession, n: int, seed: int, start: dt.datetime) -> DataFrame:
    cat_idx = int_between(uniform(seed, "category"), 0, len(CATEGORIES) - 1)
    name_idx = int_between(uniform(seed, "name"), 0, 2)
    names = F.array(*[F.lit(x) for c in CATEGORIES for x in MERCHANT_NAMES[c]])
    return _rows(spark, n).select(
        F.col("id").cast("int").alias("merchant_id"),
        F.element_at(names, cat_idx * 3 + name_idx + 1).alias("merchant_name"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), cat_idx + 1).alias("category"),
        F.when(uniform(seed, "risk") < 0.1, F.lit("HIGH")).otherwise(F.lit("LOW")).alias("risk_level"),
        pick(MERCHANT_CITIES, uniform(seed, "city")).alias("city"),
        _after(start).alias("created_at"))


def synth_accounts(spark: SparkSession, n: int, seed: int, start: dt.datetime) -> DataFrame:
    start_ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    millis = F.lpad((F.lit(start_ms) + F.col("id")).cast("string"), 13, "0")
    suffix = int_between(uniform(seed, "suffix"), 10, 99).cast("string")
    status = F.when(uniform(seed, "frozen") < FROZEN_SHARE, F.lit("FROZEN")) \
        .otherwise(weighted(ACCOUNT_STATUSES, uniform(seed, "status")))
    return _rows(spark, n).select(
        F.concat(F.lit("ACC-"), millis, F.lit("-"), suffix).alias("account_id"),
        int_between(uniform(seed, "customer"), 1, 50).alias("customer_id"),
        pick(ACCOUNT_TYPES, uniform(seed, "type")).alias("account_type"),
        cents_between(uniform(seed, "balance"), 500, 50000, 15).alias("balance"),
        weighted(CURRENCIES, uniform(seed, "currency")).alias("currency"), status.alias("status"),
        _after(start).alias("opened_at"))
