"""Merging the many small files that frequent loads leave behind, unseen by readers.

The feed lands by the hour, each hour a load of its own.  A merge copies the finished
loads of a day into as few files as their size allows and then records the day in
``_merges``.  Readers take a day's loads from the merged files once that row exists and
from the first files until then, so a merge that stops midway changes nothing.  Every row
keeps its load number, and the table can still be read as of any load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.feed_records import landed_columns, validated_feed
from ledgerflow.session import materialize, path_exists
from ledgerflow.sources.lake import BATCH_COL, Lake

DAY = f"bigint(floor({BATCH_COL} / 24))"  # loads are numbered by the hours since 1970


def land_by_hour(lake: Lake, feed_lines: DataFrame, table: str, feed: str = "transactions") -> None:
    """Write the accepted records of ``feed`` as one load for each landing hour, then record the loads."""
    hour = F.unix_date(F.to_date("received_at")).cast("bigint") * 24 + F.hour("received_at")
    records = materialize(validated_feed(feed_lines, feed).withColumn(BATCH_COL, hour).select(
        "line_id", "item", "batch_id", "received_at", *landed_columns(feed), "accepted", BATCH_COL), "hourly-records")
    # Rebalancing keeps an hour in one task, unless it is too large for one.
    lake.write_batch(records.where("accepted").drop("accepted").hint("rebalance", BATCH_COL), table)
    lake.record_loads(records.groupBy(F.col(BATCH_COL).alias("batch_id")).agg(
        F.max("received_at").alias("loaded_at"), F.count("*").alias("rows_read"),
        F.count_if("accepted").alias("rows_written"), F.count_if(~F.col("accepted")).alias("rows_rejected")), "feed_lines", table)


def _merges(lake: Lake, table: str) -> DataFrame:
    """The last merge of each day and the newest load in it: one row for a calendar day."""
    path = f"{lake.root}/_merges/{table}"
    if not path_exists(lake.spark, path):
        return lake.spark.createDataFrame([], "_day bigint, _merge bigint, _newest bigint")
    last = F.max(F.struct("_merge", "_newest")).alias("m")
    return lake.spark.read.parquet(path).groupBy("_day").agg(last).select("_day", "m._merge", "m._newest")


def read_loads(lake: Lake, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows of finished loads, each from the file that now holds it, with that file's name and size.

    ``as_of`` leaves out loads that finished later.
    """
    loads = lake.loads().where(F.col("target") == table)
    newest = (loads if as_of is None else loads.where(F.col("loaded_at") <= F.lit(as_of))).agg(F.max("batch_id")).first()[0]
    file = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_file_size")]
    merges = F.broadcast(_merges(lake, table))
    first = lake.scan_all_batches(table).select("*", *file).withColumn("_day", F.expr(DAY))
    rows = first.join(merges, "_day", "left").where(F.col("_newest").isNull() | (F.col(BATCH_COL) > F.col("_newest")))
    merged = f"{lake.root}/_merged/{table}"
    if path_exists(lake.spark, merged):
        rows = rows.withColumn("_newest", F.lit(None).cast("bigint")).unionByName(
            lake.spark.read.parquet(merged).select("*", *file).join(merges, ["_day", "_merge"]))
    return rows.where(F.col(BATCH_COL) <= F.lit(newest))


def files_by_day(lake: Lake, table: str) -> DataFrame:
    """Files and bytes that readers of each day open, its newest load, and whether all its loads are merged."""
    files = read_loads(lake, table).groupBy("_day", "_file").agg(
        F.max("_file_size").alias("size"), F.max(BATCH_COL).alias("newest"), F.max("_newest").alias("merged"))
    return files.groupBy("_day").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"), F.max("newest").alias("newest"),
                                     F.every(F.col("merged").isNotNull()).alias("merged"))


def merge_files(lake: Lake, table: str, target_mb: int = 128) -> int:
    """Merge each day that has new loads and more files than its size needs; return the number of days merged."""
    parts = F.ceil(F.col("bytes") / (target_mb << 20))
    days = materialize(files_by_day(lake, table).where(~F.col("merged") & (F.col("files") > parts)).select(
        "_day", F.col("newest").alias("_newest"), parts.alias("_parts")), "days-to-merge")
    count = days.count()
    if count:
        number = (_merges(lake, table).agg(F.max("_merge")).first()[0] or 0) + 1
        rows = (read_loads(lake, table).drop("_file", "_file_size", "_merge", "_newest")
                .join(F.broadcast(days.select("_day", "_parts")), "_day")
                .repartition("_day", F.pmod(F.xxhash64("line_id"), F.col("_parts"))).drop("_parts"))
        path = f"{lake.root}/_merged/{table}/_merge={number}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_day").parquet(path)
        days.select("_day", F.lit(number).cast("bigint").alias("_merge"), "_newest").coalesce(1).write.mode("append").parquet(
            f"{lake.root}/_merges/{table}")
    return count


def compact_landed(lake: Lake, table: str, target_mb: int = 128) -> DataFrame:
    """Merge what can be merged and return, for each landing day, its batches, records, and files before and after."""
    before = materialize(files_by_day(lake, table), "files-before")
    merge_files(lake, table, target_mb)
    held = read_loads(lake, table).groupBy("_day").agg(F.count_distinct("batch_id").alias("batches"), F.count("*").alias("records"))
    return (held.join(before.select("_day", F.col("files").alias("files_before")), "_day")
            .join(files_by_day(lake, table).select("_day", F.col("files").alias("files_after")), "_day")
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("landing_date"), "batches", "records",
                    "files_before", "files_after"))
