"""Producer feed lines to records, and record validation with reasons.

A landed line holds one JSON object, an array of objects, or anything at all.
Records are numbered per line: an object is item 1, array elements items 1, 2,
...; any other payload is one record, item 0, that can only be rejected.
Redelivered copies of a line are dropped first, by a hash aggregate over its columns
that begins before the shuffle, so copies never cross the network twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_values as J
from ledgerflow.functions.masking import mask_last4
from ledgerflow.schemas import FEED_FIELDS, FEED_OPTIONAL, TEXT_LIMITS

UNPARSEABLE = "unparseable"

# Analytical column each feed field lands in (only renames are listed).
LANDED_NAMES = {"transactions": {"location": "city"}}

# Feed fields masked before anything is stored.
PII_FEED_FIELDS = {"customers": {"name"}}


def dedupe_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies are equal in every column, so distinct rows need no sort."""
    return feed_lines.distinct()


def explode_records(lines: DataFrame) -> DataFrame:
    """Lines to records: adds ``item`` (0 for a payload that holds no object) and ``rec``, a variant."""
    v = J.parse(F.col("payload"))
    elements = F.try_variant_get(v, "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: J.is_object(e))
    records = (F.when(J.is_object(v), F.array(v))
                .when((F.size(elements) > 0) & all_objects, elements))
    return (lines.select("*", F.posexplode_outer(records).alias("_pos", "rec"))
                 .withColumn("item", F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int"))
                 .drop("_pos"))


def feed_records(feed_lines: DataFrame, feed: str | None = None, dedupe: bool = True) -> DataFrame:
    """Records of one feed (all feeds when ``feed`` is None), one copy per line."""
    lines = feed_lines if feed is None else feed_lines.where(F.col("feed") == feed)
    if dedupe:
        lines = dedupe_lines(lines)
    return explode_records(lines)


def _typed(feed: str, name: str, kind: str, f: Column) -> Column:
    if kind == "int":
        return J.int_value(f)
    if kind == "money":
        return J.money_value(f)
    if kind == "time":
        return J.time_value(f)
    text = J.as_text(f)
    if name in PII_FEED_FIELDS.get(feed, set()):
        text = mask_last4(text)
    return text


def field_reason(feed: str, name: str, kind: str, rec: Column) -> Column:
    """Null when the field is fine, else ``missing:F``, ``type:F`` or ``length:F``."""
    f = J.field(rec, name)
    missing = J.is_missing(f)
    optional = name in FEED_OPTIONAL.get(feed, set())
    reason = F.when(missing, F.lit(None if optional else f"missing:{name}").cast("string"))
    if kind != "text":
        reason = reason.when(_typed(feed, name, kind, f).isNull(), F.lit(f"type:{name}"))
    limit = TEXT_LIMITS.get(feed, {}).get(name)
    if limit is not None:
        reason = reason.when(F.length(J.as_text(f)) > limit, F.lit(f"length:{name}"))
    return reason


def validate_records(records: DataFrame, feed: str) -> DataFrame:
    """Add ``reasons`` (every problem, in declared field order), ``accepted`` and typed fields.

    Typed fields are filled only for accepted records; text stays exactly as sent
    except PII fields, which are masked here so no raw value moves further.
    """
    rec = F.col("rec")
    fields = FEED_FIELDS[feed]
    per_field = F.array_compact(F.array(*[field_reason(feed, n, k, rec) for n, k in fields]))
    reasons = F.when(rec.isNull(), F.array(F.lit(UNPARSEABLE))).otherwise(per_field)
    out = records.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    typed_cols = []
    for name, kind in fields:
        landed = LANDED_NAMES.get(feed, {}).get(name, name)
        value = _typed(feed, name, kind, J.field(rec, name))
        typed_cols.append(F.when(F.col("accepted"), value).alias(landed))
    return out.select(*[c for c in out.columns if c != "rec"], *typed_cols, "rec")


def landed_columns(feed: str) -> list[str]:
    return [LANDED_NAMES.get(feed, {}).get(n, n) for n, _ in FEED_FIELDS[feed]]


def validated_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Deduplicated, exploded and validated records of one feed."""
    return validate_records(feed_records(feed_lines, feed), feed)


def quarantine_rows(validated: DataFrame, feed: str) -> DataFrame:
    """Rejected records as the quarantine table keeps them: source text and reasons.

    Feeds with PII fields keep a digest of the line instead of its text, since a
    broken line cannot be masked reliably.
    """
    rejected = validated.where(~F.col("accepted"))
    if PII_FEED_FIELDS.get(feed):
        source = F.lit(None).cast("string")
        digest = F.sha2(F.col("payload"), 256)
    else:
        source = F.col("payload")
        digest = F.sha2(F.col("payload"), 256)
    return rejected.select(
        F.lit(feed).alias("feed"), "line_id", "item", "batch_id", "received_at",
        source.alias("source_text"), digest.alias("source_sha256"), "reasons")
