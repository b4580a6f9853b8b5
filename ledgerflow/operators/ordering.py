"""Global ranks and running totals without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead the
rows are range-partitioned on the full ordering key (ties on a hot leading value
are split by the later columns), ranked inside each range bucket (by position after a
sort within the bucket, or by adding up the sorted values as they pass, so without a
second shuffle of the rows), and shifted by the totals of the earlier buckets.  The bucketed rows are written once and
the totals taken from those files: a second range shuffle would draw its own sample and
so other boundaries.  The bucket table has one row per bucket, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import materialize

_BUCKET = "_range_bucket"


def _running_sum(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` so far within each partition, in the rows' present order; nulls add nothing."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sums = pc.cumulative_sum(pc.fill_null(batch[value], 0), start=before)
            before = sums[-1].as_py() if len(sums) else before
            yield batch.append_column(out, sums)

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField(out, T.LongType())]))


def ordered_prefix(df: DataFrame, order_cols: list[str], out: str,
                   value: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the running total of ``value`` (row count when None) in ``order_cols`` order.

    ``order_cols`` must order the rows totally for the result to be repeatable.
    The first row gets its own value (1 for a count).
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    measure = F.lit(1).cast("bigint") if value is None else value.cast("bigint")
    ranged = (df.withColumn("_measure", measure).repartitionByRange(n, *order)
                .withColumn(_BUCKET, F.spark_partition_id()))
    if value is None:
        # A row count needs no window: sorted inside its range bucket, a row's
        # rank is its position, read off monotonically_increasing_id (bucket
        # index in the upper bits, position in the lower 33), with no shuffle.
        base = F.spark_partition_id().cast("bigint") * F.lit(1 << 33)
        local = ranged.sortWithinPartitions(*order).withColumn(
            "_local", F.monotonically_increasing_id() - base + F.lit(1))
    else:
        local = _running_sum(ranged.sortWithinPartitions(*order), "_measure", "_local")
    local = materialize(local, "ordered")
    totals = local.groupBy(_BUCKET).agg(F.sum("_measure").alias("_bucket_total"))
    offsets = totals.select(
        _BUCKET,
        (F.sum("_bucket_total").over(Window.orderBy(_BUCKET)) - F.col("_bucket_total")).alias("_offset"))
    return (local.join(F.broadcast(offsets), _BUCKET, "left")
                 .withColumn(out, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
                 .drop(_BUCKET, "_measure", "_local", "_offset"))
