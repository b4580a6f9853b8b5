"""Incremental loads from the operational tables and the producer feed into the lake.

A load fixes its upper cursor at the start, validates and conforms the rows in
one fused projection, writes accepted rows as its own batch partition and
rejected rows (with reasons) to quarantine, and records its load row last.  A
rerun after a stop recomputes the same batch id and replaces its partition, so
nothing is duplicated; the cursor moves only once the load row exists.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import json_values as J
from ledgerflow.functions.masking import mask_last4
from ledgerflow.operators.conform import conform_transactions
from ledgerflow.operators.feed_records import (UNPARSEABLE, feed_records, quarantine_rows, validate_records,
                                               validated_feed)
from ledgerflow.operators.governance import tag_pii
from ledgerflow.operators.keys import ARRIVAL_ORDER, assign_consecutive_keys, current_max
from ledgerflow.operators.ordering import ordered_prefix
from ledgerflow.operators.validate import validate_source_rows
from ledgerflow.schemas import ANALYTICAL_COLUMNS, ANALYTICAL_KEYS, PII_COLUMNS
from ledgerflow.session import materialize
from ledgerflow.sources.lake import BATCH_COL, Lake
from ledgerflow.sources.operational import extract_above, extract_accounts_above

SOURCE_NAMES = {"transactions": "bank_transactions", "customers": "bank_customers",
                "merchants": "bank_merchants", "accounts": "bank_accounts"}


@dataclasses.dataclass
class LoadResult:
    table: str
    batch_id: int | None
    cursor_lo: object
    cursor_hi: object
    rows_read: int
    rows_written: int
    rows_rejected: int


def _pre_mask(table: str) -> dict:
    return {"name": mask_last4("name")} if table == "customers" else {}


def _tagged(df: DataFrame, table: str) -> DataFrame:
    return tag_pii(df, PII_COLUMNS.get(table, set()))


def _cursor_value(table: str, text):
    if text is None:
        return None
    return text if table == "accounts" else int(text)


def stored_cursor(lake: Lake, table: str):
    last = lake.last_load(table)
    return None if last is None else _cursor_value(table, last["cursor_hi"])


def load_rows(lake: Lake, rows: DataFrame, table: str, cursor_lo, cursor_hi, source: str) -> LoadResult:
    """Validate, write one batch and its quarantine, then record the load.

    Nothing is cached: the source is read once for the accepted and once for the
    rejected rows, and both are counted from the files just written.
    """
    validated = validate_source_rows(rows, table, _pre_mask(table))
    batch_id = lake.next_batch_id(table)
    columns = [n for n, _ in ANALYTICAL_COLUMNS[table]]
    lake.write_batch(_tagged(validated.where("accepted").select(*columns), table), table, batch_id)
    lake.write_quarantine(validated.where(~F.col("accepted")).select("source", "reasons"), table, batch_id)
    this_batch = F.col(BATCH_COL) == batch_id
    written = lake.scan_all_batches(table).where(this_batch).count()
    rejected = lake.quarantined(table).where(this_batch).count()
    lake.record_load(source, table, batch_id, cursor_lo, cursor_hi, written + rejected, written, rejected)
    return LoadResult(table, batch_id, cursor_lo, cursor_hi, written + rejected, written, rejected)


def sync_table(lake: Lake, source_rows: DataFrame, table: str, cursor="stored",
               overlap_ms: int = 60000) -> LoadResult:
    """One incremental load of ``table`` from its operational rows.

    ``cursor`` is the last loaded key, ``None`` for a first run, or ``"stored"``
    to take it from the loads table.  Text-keyed accounts re-read an overlap
    below the cursor and skip ids already loaded.
    """
    lo = stored_cursor(lake, table) if cursor == "stored" else cursor
    source = SOURCE_NAMES[table]
    if table == "accounts":
        loaded = lake.scan("accounts").select("account_id")
        refused = lake.refused("accounts")
        if refused is not None:
            loaded = loaded.unionByName(refused.select("source.account_id"))
        rows, hi = extract_accounts_above(source_rows, lo, overlap_ms, loaded)
        if rows.isEmpty():
            return LoadResult(table, None, lo, lo, 0, 0, 0)
    else:
        rows, hi = extract_above(source_rows, ANALYTICAL_KEYS[table], lo)
        if hi == lo:
            return LoadResult(table, None, lo, lo, 0, 0, 0)
    return load_rows(lake, rows, table, lo, hi, source)


def catch_up_loads(lake: Lake, source_rows: DataFrame, batch_rows: int = 1_000_000,
                   table: str = "transactions") -> list[LoadResult]:
    """Bounded loads of ``batch_rows`` rows each, by key, until nothing is new.

    Load boundaries for every remaining row come from one distributed ranking
    pass; only one small row per load reaches the driver.  Each load then reads
    its key range (pushed into the scan), and resumes from the recorded cursor.
    """
    key = ANALYTICAL_KEYS[table]
    lo = stored_cursor(lake, table)
    pending = source_rows if lo is None else source_rows.where(F.col(key) > F.lit(lo))
    ranked = ordered_prefix(pending.select(key), [key], "_rank")
    bounds = (ranked.groupBy(((F.col("_rank") - 1) / batch_rows).cast("bigint").alias("load"))
              .agg(F.max(key).alias("hi")).orderBy("load").collect())
    results = []
    for b in bounds:
        hi = b["hi"]
        cond = F.col(key) <= F.lit(hi)
        if lo is not None:
            cond = cond & (F.col(key) > F.lit(lo))
        results.append(load_rows(lake, source_rows.where(cond), table, lo, hi, SOURCE_NAMES[table]))
        lo = hi
    return results


def loads_frame(spark: SparkSession, results: list[LoadResult], first_no: int = 1) -> DataFrame:
    rows = [(i + first_no, None if r.cursor_lo is None else int(r.cursor_lo), int(r.cursor_hi),
             r.rows_read, r.rows_written, r.rows_rejected) for i, r in enumerate(results)]
    return spark.createDataFrame(
        rows, "load_no int, cursor_lo bigint, cursor_hi bigint, rows_read bigint, rows_written bigint, "
              "rows_rejected bigint")


def batch_of(tx_id_col, batch_rows: int = 1_000_000):
    """The load batch a transaction falls in: floor((tx_id - 1) / batch_rows) + 1."""
    return (F.floor((tx_id_col - 1) / F.lit(batch_rows)) + 1).cast("bigint")


def append_in_batches(lake: Lake, tx: DataFrame, batch_rows: int = 1_000_000) -> DataFrame:
    """Append conformed transactions under their batch ids, then retry the first batch.

    All batches go out in one write (one task per partition and batch); the retry
    overwrites only its own partition, so every key stays once.
    """
    conformed = conform_transactions(tx).withColumn(BATCH_COL, batch_of(F.col("tx_id"), batch_rows))
    lake.write_batch(conformed, "transactions")
    first = conformed.agg(F.min(BATCH_COL)).first()[0]
    if first is not None:
        lake.write_batch(conformed.where(F.col(BATCH_COL) == F.lit(first)), "transactions")
    return lake.scan_all_batches("transactions")


# Producer feed records -> operational rows.

FEED_KEYS = {"transactions": "tx_id", "customers": "customer_id", "merchants": "merchant_id"}

FEED_SOURCE_FIELDS = {
    "transactions": [("user_id", "bigint"), ("merchant_id", "bigint"), ("amount", "decimal(10,2)"),
                     ("tx_time", "time"), ("status", "text:20"), ("location", "text:50")],
    "customers": [("name", "text:100"), ("age", "int"), ("credit_limit", "decimal(10,2)"),
                  ("risk_profile", "text:20"), ("created_at", "time")],
    "merchants": [("merchant_name", "text:100"), ("category", "text:50"), ("risk_level", "text:20"),
                  ("city", "text:50"), ("created_at", "time")],
    "accounts": [("account_id", "text:20"), ("customer_id", "bigint"), ("account_type", "text:20"),
                 ("balance", "decimal(15,2)"), ("currency", "text:10"), ("status", "text:20"),
                 ("opened_at", "time")],
}


def _source_value(name: str, kind: str, rec, required: bool):
    f = J.field(rec, name)
    if kind == "bigint":
        value = J.bigint_value(f)
    elif kind == "int":
        value = J.int_value(f)
    elif kind.startswith("decimal"):
        p, s = kind[len("decimal("):-1].split(",")
        value = J.money_decimal(f, int(p), int(s))
    elif kind == "time":
        value = J.time_value(f)
    else:
        value = F.when(J.is_string(f), J.as_text(f)) if required else J.as_text(f)
    reason = F.when(J.is_missing(f), F.lit(f"missing:{name}" if required else None).cast("string"))
    reason = reason.when(value.isNull(), F.lit(f"type:{name}"))
    if kind.startswith("text:"):
        reason = reason.when(F.length(value) > int(kind.split(":")[1]), F.lit(f"length:{name}"))
    return F.when(~J.is_missing(f), value), reason


def feed_source_rows(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Feed records as operational rows, each with every reason to refuse it.

    Transactions may lack fields, which become null; the master feeds (customers,
    merchants, accounts) must carry all of theirs.  A payload without records is one
    refused row, item 0.
    """
    values, reasons = [], []
    for name, kind in FEED_SOURCE_FIELDS[feed]:
        v, r = _source_value(name, kind, F.col("rec"), required=feed != "transactions")
        values.append(v.alias(name))
        reasons.append(r)
    problems = F.when(F.col("item") == 0, F.array(F.lit(UNPARSEABLE))).otherwise(F.array_compact(F.array(*reasons)))
    return (feed_records(feed_lines, feed)
            .select("line_id", "batch_id", "item", "received_at", *values, "payload", problems.alias("reasons"))
            .withColumn("accepted", F.size("reasons") == 0))


INSERTED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("item", T.IntegerType()),
                                T.StructField("key", T.StringType())])
REFUSED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("item", T.IntegerType()),
                               T.StructField("payload", T.StringType()),
                               T.StructField("reasons", T.StringType())])


def refuse_taken_ids(records: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Refuse records whose own key is in ``existing`` or in an earlier acceptable record.

    The first record of each key is found by a hash aggregate, so a key that the
    producer repeats many times is one row for each task.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    taken = existing.select(key).distinct().withColumn("_taken", F.lit(True))
    first = (records.where("accepted").groupBy(key).agg(F.min(arrival).alias("_first"))
             .join(taken, key, "left"))
    problem = (F.when(~F.col("accepted"), F.lit(None).cast("string"))
               .when(F.col("_taken"), F.lit(f"exists:{key}"))
               .when(arrival != F.col("_first"), F.lit(f"repeated:{key}")))
    return (records.join(first, key, "left")
            .withColumn("reasons", F.concat("reasons", F.array_compact(F.array(problem))))
            .withColumn("accepted", F.size("reasons") == 0).drop("_first", "_taken"))


def feed_to_source(feed_lines: DataFrame, source_table: DataFrame, store, feed: str = "transactions",
                   table: str | None = None) -> DataFrame:
    """Insert accepted feed records into an operational table, once each; keep the refused ones.

    Keys continue after the table's current maximum in arrival order; accounts bring
    their own.  The store remembers the key given to every (line, item) in
    ``<table>_feed_inserted`` before the rows themselves are appended.  A rerun gives
    known records no new key: it only appends rows that an interrupted run left out.
    Refused records go to ``<table>_feed_refused`` with their line and reasons (joined by
    commas).  Returns the records that are new in this run.
    """
    table = table or feed
    inserted, refused = f"{table}_feed_inserted", f"{table}_feed_refused"
    store.create(inserted, INSERTED_SCHEMA)
    store.create(refused, REFUSED_SCHEMA)
    key = FEED_KEYS.get(feed)
    # The parsed batch is written once: ranking samples and scans it several times.
    records = materialize(feed_source_rows(feed_lines, feed), f"feed-{feed}-records")
    known = store.read(inserted)
    seen = records.join(known, ["line_id", "item"])
    records = records.join(known, ["line_id", "item"], "left_anti")
    if key is None:
        records = materialize(refuse_taken_ids(records, source_table.select("account_id").unionByName(
            known.select(F.col("key").alias("account_id"))), "account_id"), f"feed-{feed}-checked")
    store.append(records.where("not accepted").withColumn("reasons", F.array_join("reasons", ",")),
                 refused, ["line_id", "item"])
    new = records.where("accepted")
    if key is not None:
        last = max(current_max(source_table, key),
                   known.agg(F.max(F.col("key").cast("bigint"))).first()[0] or 0)
        new = assign_consecutive_keys(new, last, out=key, order=ARRIVAL_ORDER)
        seen = seen.withColumn(key, F.col("key").cast("bigint"))
    own_key = key or "account_id"
    # Fix the keyed batch once: the appends and the caller read the same rows.
    new = materialize(new, f"feed-{feed}-keyed")
    rows = seen.select(new.columns).unionByName(new)
    store.append(new.withColumn("key", F.col(own_key).cast("string")), inserted, ["line_id", "item"])
    store.append(rows, table, own_key)
    return new


MASTER_FEEDS = ("customers", "merchants", "accounts")


def load_master_feeds(feed_lines: DataFrame, tables: dict[str, DataFrame], store) -> DataFrame:
    """Insert customer, merchant and account records into their operational tables, as one result.

    Columns that a record's table lacks are null.
    """
    out = None
    for feed in MASTER_FEEDS:
        store.create(feed, tables[feed].schema)
        rows = feed_to_source(feed_lines, tables[feed], store, feed).drop("batch_id", "received_at", "payload",
                                                                          "reasons", "accepted")
        rows = rows.withColumn("feed", F.lit(feed))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def validate_and_quarantine(lake: Lake, feed_lines: DataFrame, feed: str = "transactions",
                            batch_id: int = 1) -> DataFrame:
    """Every record of a feed with its verdict and reasons; rejects go to the quarantine table."""
    v = validated_feed(feed_lines, feed)
    lake.write_quarantine(quarantine_rows(v, feed), f"feed_{feed}", batch_id)
    return v


FEEDS = ("transactions", "customers", "merchants", "accounts")


def reject_counts(records: DataFrame) -> DataFrame:
    """Rejected records per feed and reason (a record with several reasons counts under each).

    ``records`` are exploded feed records of any feeds; each feed is validated
    by its own rules and the counts come from one partial/final aggregate.
    """
    parts = []
    for feed in FEEDS:
        v = validate_records(records.where(F.col("feed") == feed), feed).where(~F.col("accepted"))
        parts.append(v.select(F.lit(feed).alias("feed"), F.explode("reasons").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "reason").agg(F.count("*").alias("records"))


def quarantine_report(feed_lines: DataFrame) -> DataFrame:
    """Rejected feed records per feed and reason, one copy of each line counted."""
    return reject_counts(feed_records(feed_lines))  # one dedupe shuffle, reused by every feed
