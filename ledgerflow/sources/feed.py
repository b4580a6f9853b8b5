"""JSON feed records: typed reading of landed lines, and writing rows as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_values as J
from ledgerflow.functions.masking import mask_last4
from ledgerflow.operators.feed_records import explode_records
from ledgerflow.operators.ordering import ordered_prefix

# The transactions feed's reader schema: field -> declared kind.
TRANSACTION_READ_FIELDS = [("user_id", "bigint"), ("merchant_id", "bigint"), ("amount", "double"),
                           ("tx_time", "string"), ("status", "string"), ("location", "string")]


def _read_field(rec, name: str, kind: str):
    f = J.field(rec, name)
    if kind == "bigint":
        value = J.bigint_value(f)
    elif kind == "double":
        value = F.when(J.is_number(f), F.try_variant_get(f, "$", "double"))
    else:
        value = F.when(J.is_string(f), J.as_text(f))
    wrong_kind = ~J.is_missing(f) & value.isNull()
    return value, wrong_kind


def json_records_read(feed_lines: DataFrame, feed: str = "transactions") -> DataFrame:
    """Typed records of a feed's lines, one per object; unreadable lines kept as item 0, corrupt.

    Fields match by exact name; a value of the wrong JSON kind is null and marks
    the record corrupt.  Redelivered lines are kept as often as they occur.
    """
    lines = feed_lines.where(F.col("feed") == feed)
    rec = explode_records(lines)
    values, flags = [], []
    for name, kind in TRANSACTION_READ_FIELDS:
        value, wrong = _read_field(F.col("rec"), name, kind)
        values.append(value.alias(name))
        flags.append(wrong)
    corrupt = F.col("rec").isNull()
    for w in flags:
        corrupt = corrupt | w
    return rec.select("line_id", "item", *values, corrupt.alias("corrupt"))


def customer_json_records(customers: DataFrame) -> DataFrame:
    """Each customer as a JSON object in the feed writer's layout, nulls written as null.

    The name is masked before serialising; ``created_at`` is written as
    microseconds since 1970-01-01 00:00:00 (wall clock, no zone).
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.col("created_at").cast("timestamp_ntz"))
    body = F.struct(F.col("customer_id").cast("bigint").alias("customer_id"), mask_last4("name").alias("name"),
                    F.col("age").cast("int").alias("age"), F.col("credit_limit").alias("credit_limit"),
                    F.col("risk_profile").alias("risk_profile"), micros.alias("created_at"))
    return customers.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                            F.to_json(body, {"ignoreNullFields": "false"}).alias("record"))


def write_json_record_arrays(records: DataFrame, path: str, group_size: int = 1000,
                             order: str = "customer_id") -> None:
    """Write records as JSON arrays of at most ``group_size`` objects, one array per line.

    Groups come from a gap-free rank, so every group is bounded whatever the
    key distribution; ``collect_list`` never gathers more than ``group_size``.
    """
    ranked = ordered_prefix(records, [order], "_rank")
    grouped = (ranked.groupBy(((F.col("_rank") - 1) / group_size).cast("bigint").alias("_group"))
               .agg(F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("record")))).alias("items")))
    text = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["record"]), ","), F.lit("]"))
    grouped.select(text.alias("value")).write.mode("overwrite").text(path)
