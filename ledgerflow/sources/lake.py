"""The analytical store: Parquet tables partitioned by load batch, plus a loads table.

Each load writes its rows under ``_batch_id=<n>`` with dynamic partition
overwrite, so a retried load replaces its own partition and nothing else; then
it appends one row to ``_loads``.  Readers see only batches listed there, so an
unfinished load is never visible.  This assumes one writer per table.

Frequent loads leave many small files.  ``merge_loads`` copies finished loads into large
ones, and every reader takes those loads from there once the merge is recorded.  Rows keep
their load number, so reads as of an earlier load give the same rows as before.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.key_ranges import closeness
from ledgerflow.schemas import ANALYTICAL_COLUMNS, analytical_schema
from ledgerflow.session import path_exists

BATCH_COL = "_batch_id"

LOADS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("cursor_lo", T.StringType()), T.StructField("cursor_hi", T.StringType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


SEGMENT_SCHEMA = "version bigint, path string, first_batch bigint, last_batch bigint, bytes bigint"


class Lake:
    """A folder holding analytical tables, their quarantine and the loads table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/_quarantine/{table}"

    @property
    def loads_path(self) -> str:
        return f"{self.root}/_loads"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    # loads table
    def loads(self) -> DataFrame:
        if not self._exists(self.loads_path):
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self.spark.read.schema(LOADS_SCHEMA).option("recursiveFileLookup", "true").parquet(self.loads_path)

    def _load_path(self, target: str, batch_id: int) -> str:
        return f"{self.loads_path}/{target}/{int(batch_id)}"

    def recorded_load(self, target: str, batch_id: int):
        """The load row of one batch, or None; no other load row is read, however many there are."""
        path = self._load_path(target, batch_id)
        return self.spark.read.schema(LOADS_SCHEMA).parquet(path).first() if self._exists(f"{path}/_SUCCESS") else None

    def last_load(self, target: str):
        """The most recent recorded load of ``target`` as a Row, or None."""
        rows = (self.loads().where(F.col("target") == target)
                .orderBy(F.desc("batch_id")).limit(1).collect())
        return rows[0] if rows else None

    def next_batch_id(self, target: str) -> int:
        last = self.last_load(target)
        return 1 if last is None else int(last["batch_id"]) + 1

    def record_load(self, source: str, target: str, batch_id: int, cursor_lo, cursor_hi,
                    rows_read: int, rows_written: int, rows_rejected: int,
                    loaded_at: dt.datetime | None = None) -> None:
        """Write the load row of one batch; written last, it is what makes the batch visible."""
        row = (source, target, int(batch_id), loaded_at or dt.datetime.now().replace(microsecond=0),
               None if cursor_lo is None else str(cursor_lo), None if cursor_hi is None else str(cursor_hi),
               int(rows_read), int(rows_written), int(rows_rejected))
        (self.spark.createDataFrame([row], LOADS_SCHEMA).coalesce(1).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(self._load_path(target, batch_id)))

    def record_loads(self, loads: DataFrame, source: str, target: str) -> None:
        """Append many load rows at once; columns of the loads table that ``loads`` lacks are null."""
        given = loads.withColumns({"source": F.lit(source), "target": F.lit(target)})
        rows = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in LOADS_SCHEMA])
        rows.coalesce(1).write.mode("append").parquet(self.loads_path)

    # data
    def write_batch(self, df: DataFrame, table: str, batch_id: int | None = None) -> None:
        """Write rows as their batch partition(s), replacing only those partitions.

        With a ``batch_id``, an attempt without rows also replaces what an earlier one left.
        """
        if batch_id is not None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                f"{self.table_path(table)}/{BATCH_COL}={int(batch_id)}")
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL).parquet(self.table_path(table)))

    def write_quarantine(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.quarantine_path(table)}/{BATCH_COL}={int(batch_id)}")

    def quarantined(self, table: str) -> DataFrame | None:
        """The refused source rows of ``table``, or None before the first of them."""
        path = self.quarantine_path(table)
        return self.spark.read.parquet(path) if self._exists(path) else None

    def refused(self, table: str) -> DataFrame | None:
        """The refused source rows of finished loads; what a stopped load left is not among them."""
        last, rows = self.last_load(table), self.quarantined(table)
        return None if last is None or rows is None else rows.where(F.col(BATCH_COL) <= F.lit(int(last["batch_id"])))

    def scan_all_batches(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Every written batch, finished or not, with ``_batch_id``.

        Analytical tables are read with their declared schema; other tables the
        lake holds (feed landings) with the schema stored in their files.
        """
        if schema is None and table in ANALYTICAL_COLUMNS:
            schema = analytical_schema(table)
        exists = self._exists(self.table_path(table))
        if schema is None:
            if not exists:
                raise FileNotFoundError(f"{table} has never been written")
            return self.spark.read.parquet(self.table_path(table))
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        if not exists:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.table_path(table))

    def segments(self, table: str) -> list:
        """The merged files in use, in the order of their loads: one row for each folder of them."""
        path = f"{self.root}/_segments/{table}"
        if not self._exists(path):
            return []
        rows = self.spark.read.schema(SEGMENT_SCHEMA).parquet(path)
        newest = rows.agg(F.max("version")).first()[0]
        return rows.where(F.col("version") == newest).orderBy("first_batch").collect()

    def read_loads(self, table: str, last: int, schema: T.StructType | None = None) -> DataFrame:
        """Rows of all recorded loads up to ``last``, with ``_batch_id``, each from the file that now holds it."""
        segments = self.segments(table)
        if not segments:
            return self.scan_all_batches(table, schema).where(F.col(BATCH_COL) <= F.lit(last))
        loads = self.loads().where((F.col("target") == table) & (F.col("batch_id") <= last)
                                   & (F.col("batch_id") > segments[-1]["last_batch"]))
        single = [f"{self.table_path(table)}/{BATCH_COL}={r.batch_id}" for r in loads.select("batch_id").distinct().collect()]
        merged = [s["path"] for s in segments if s["first_batch"] <= last]
        if schema is None and table in ANALYTICAL_COLUMNS:
            schema = analytical_schema(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())]))
        parts = [reader.parquet(*merged)] if merged else []
        if single:
            parts.append(reader.option("basePath", self.table_path(table)).parquet(*single)
                         .withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint")))
        if not parts:
            return self.scan_all_batches(table, schema).where(F.lit(False))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.where(F.col(BATCH_COL) <= F.lit(last))

    def merge_loads(self, table: str, target_mb: float = 128, near: tuple[str, ...] = ()) -> int:
        """Merge the loads since the last merge, and merged files still under half the size; return the loads merged.

        Rows are sorted by load or, with ``near``, so that filters on those columns skip most of the files.

        Large merged files are never written again, so every row is copied a few times at
        most.  Readers change over when the list of files in use is written, at the end.
        """
        last, segments, target = self.last_load(table), self.segments(table), target_mb * 2 ** 20
        merged_to = segments[-1]["last_batch"] if segments else None
        if last is None or last["batch_id"] == merged_to:
            return 0
        keep = list(segments)
        while keep and keep[-1]["bytes"] < target / 2:
            keep.pop()
        small = segments[len(keep):]
        rows = self.read_loads(table, int(last["batch_id"]))
        if keep:
            rows = rows.where(F.col(BATCH_COL) > keep[-1]["last_batch"])
        new = self.scan_all_batches(table).where(F.col(BATCH_COL) <= F.lit(int(last["batch_id"])))
        if segments:
            new = new.where(F.col(BATCH_COL) > merged_to)
        found = new.groupBy("_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.min(BATCH_COL).alias("first")).agg(
            F.sum("size").alias("bytes"), F.min("first").alias("first")).first()
        total = (found["bytes"] or 0) + sum(s["bytes"] for s in small)
        first = small[0]["first_batch"] if small else found["first"] or last["batch_id"]
        version = segments[-1]["version"] + 1 if segments else 1
        parts = max(1, math.ceil(total / target))
        path = f"{self.root}/_merged_loads/{table}/{version}"
        # A load larger than a file is spread by a hash of its rows.
        columns = [c for c in rows.columns if c != BATCH_COL]
        order = closeness(rows, list(near)) if near else F.col(BATCH_COL)
        (rows.select(*columns, BATCH_COL).repartitionByRange(parts, order, F.xxhash64(*columns))
             .sortWithinPartitions(order, BATCH_COL).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path))
        size = self.spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct().agg(
            F.sum("file_size")).first()[0]
        used = [(version, s["path"], s["first_batch"], s["last_batch"], s["bytes"]) for s in keep]
        used.append((version, path, int(first), int(last["batch_id"]), int(size or 0)))
        self.spark.createDataFrame(used, SEGMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_segments/{table}")
        loads = self.loads().where(F.col("target") == table)
        return (loads if merged_to is None else loads.where(F.col("batch_id") > merged_to)).count()

    def scan(self, table: str, schema: T.StructType | None = None, with_batch: bool = False) -> DataFrame:
        """Current rows of ``table``: only batches whose load was recorded.

        With one writer the only unrecorded batch is the newest, so the bound is
        a single ``_batch_id <= n`` predicate, which prunes partitions.
        """
        last = self.last_load(table)
        if last is None:
            df = self.scan_all_batches(table, schema).where(F.lit(False))
        else:
            df = self.read_loads(table, int(last["batch_id"]), schema)
        return df if with_batch else df.drop(BATCH_COL)

    def as_of(self, table: str, ts: dt.datetime, schema: T.StructType | None = None) -> DataFrame:
        """``table`` as it stood at ``ts`` by load time; an error before the first load."""
        loads = self.loads().where((F.col("target") == table) & (F.col("loaded_at") <= F.lit(ts)))
        last = loads.agg(F.max("batch_id")).first()[0]
        if last is None:
            raise ValueError(f"{table} had no load at or before {ts}")
        return self.read_loads(table, int(last), schema).drop(BATCH_COL)


def create_tables(spark: SparkSession, lake_root: str, namespace: str = "bank") -> DataFrame:
    """Declare the namespace and the four analytical tables if absent; list their columns.

    Existing tables and rows are left as they are.  The column list comes from
    the catalog after creation, so it shows what was actually declared.
    """
    root = lake_root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/_catalog/{namespace}.db'")
    rows = []
    for table, columns in ANALYTICAL_COLUMNS.items():
        ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({ddl}, {BATCH_COL} bigint) "
                  f"USING parquet PARTITIONED BY ({BATCH_COL}) LOCATION '{root}/{table}'")
        declared = [f for f in spark.table(f"{namespace}.{table}").schema.fields if f.name != BATCH_COL]
        rows += [(table, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(declared)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
