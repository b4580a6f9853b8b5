"""What each payer did before each transaction: bursts, sums and new places.

One payer may hold a large share of all transactions, so no step gathers a payer's rows
in one task.  Counts within the last hours come from running totals over all transactions
in order of payer and time: the total at the transaction less the total where its span
began.  The rows are sorted in ranges, which may cut a payer's history anywhere, and each
range then adds what the ranges before it hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conform import landed_transactions
from ledgerflow.operators.dashboards import LANDED_TX_WHERE
from ledgerflow.session import materialize

# What a row of the ordered events is.  At equal times a span begins before the transactions.
DAY_BEGINS, HOUR_BEGINS, PAYMENT = 0, 1, 2

# Payments before a transaction and before its hour and day, sums of them in cents, and seconds since the payer's last one.
_BEFORE = ("n", "hour_n", "day_n", "total", "day_total", "seconds")
# The row that closes a range has the range's own n and total, its first payment as tx_id, and who paid first and last.
_NUMBERS = ("tx_id", *_BEFORE, "first_user", "first_at", "last_user", "last_at")
_TOTALS = "part int, closing boolean, " + ", ".join(f"{name} bigint" for name in _NUMBERS)


def _events(landed: DataFrame) -> DataFrame:
    """Each transaction at its time, and the beginnings of its hour and day, in ranges of payer and time."""
    def at(kind: int, hours: int):
        time = F.col("tx_time") - F.expr(f"INTERVAL {hours} HOURS") if hours else F.col("tx_time")
        return F.struct(F.lit(kind).alias("kind"), time.alias("time"))

    order = ["user_id", "time", "kind", "tx_id"]
    parts = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (landed.select("tx_id", "user_id", (F.col("amount") * 100).cast("bigint").alias("cents"),
                          F.explode(F.array(at(PAYMENT, 0), at(HOUR_BEGINS, 1), at(DAY_BEGINS, 24))).alias("e"))
            .select("tx_id", "user_id", "cents", "e.kind", "e.time")
            .repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()))


def _stored(part: pa.Scalar, closing: bool, numbers: dict[str, pa.Array | pa.ChunkedArray]) -> list[pa.RecordBatch]:
    """Rows with every column of the totals; numbers that are not given are null."""
    size = len(numbers["n"])
    columns = {name: numbers.get(name, pa.nulls(size, pa.int64())) for name in _NUMBERS}
    return pa.table({"part": pa.repeat(part, size), "closing": pa.repeat(closing, size), **columns}).to_batches()


def _totals_so_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count what lies before each event of a range, and close the range with one row about all of it.

    The events of a transaction that share a batch leave as one row.
    """
    n = total = 0
    part = first_tx = first_user = first_at = last_user = last_at = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, kind = batch["part"][0], batch["kind"].to_numpy()
        paid = kind == PAYMENT
        amounts = np.where(paid, batch["cents"].to_numpy(), 0)
        counts, sums = n + np.cumsum(paid), total + np.cumsum(amounts)
        seconds, follows = np.zeros(len(kind), np.int64), np.zeros(len(kind), bool)
        if paid.any():
            user, at = batch["user_id"].to_numpy()[paid], batch["time"].cast(pa.int64()).to_numpy()[paid]
            if last_user is None:
                first_tx, first_user, first_at = batch["tx_id"][int(paid.argmax())].as_py(), user[0], at[0]
            follows[paid] = np.append(last_user == user[0], user[1:] == user[:-1])
            seconds[paid] = np.diff(at, prepend=at[0] if last_at is None else last_at) // 1_000_000
            last_user, last_at = user[-1], at[-1]

        def of(event: int, values: np.ndarray) -> pa.Array:
            return pa.array(values, mask=kind != event)

        before, spent = counts - paid, sums - amounts
        events = pa.table({
            "tx_id": batch["tx_id"], "n": of(PAYMENT, before), "hour_n": of(HOUR_BEGINS, before), "day_n": of(DAY_BEGINS, before),
            "total": of(PAYMENT, spent), "day_total": of(DAY_BEGINS, spent), "seconds": pa.array(seconds, mask=~follows)})
        merged = events.group_by("tx_id", use_threads=False).aggregate([(name, "max") for name in _BEFORE])
        yield from _stored(part, False, {"tx_id": merged["tx_id"], **{name: merged[f"{name}_max"] for name in _BEFORE}})
        n, total = int(counts[-1]), int(sums[-1])
    if part is not None:
        whole = {"tx_id": first_tx, "n": n, "total": total, "first_user": first_user, "first_at": first_at,
                 "last_user": last_user, "last_at": last_at}
        yield from _stored(part, True, {name: pa.array([value], pa.int64()) for name, value in whole.items()})


def _earlier_ranges(ranges: DataFrame) -> DataFrame:
    """One row per range: payments and their sum before it, and seconds from its payer's last earlier payment to its first."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("last_user").isNotNull(), F.struct("last_user", "last_at"))).over(before)
    since = F.floor((F.col("first_at") - F.col("last.last_at")) / F.lit(1_000_000))
    return ranges.where("closing").withColumn("last", last).select(
        "part", F.col("tx_id").alias("first_tx"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("total_before"),
        F.when(F.col("last.last_user") == F.col("first_user"), since).alias("first_seconds"))


def payer_history(tx: DataFrame) -> DataFrame:
    """Per landed transaction: its payer's earlier ones within 1 and 24 hours, the time since the last, and a new city.

    Earlier means a smaller time, or the same time and a smaller ``tx_id``.  Spans include
    their beginning.  ``new_city`` looks at the whole history; two null cities are equal.
    Later transactions never change a row.  Every row needs a ``tx_id`` of its own.
    """
    landed = landed_transactions(tx)
    ranges = materialize(_events(landed).mapInArrow(_totals_so_far, _TOTALS), "payer-totals")
    # The first payment of a range may follow one of the same payer in an earlier range.
    first_seconds = F.when(F.col("tx_id").eqNullSafe(F.col("first_tx")), F.col("first_seconds"))
    totals = ranges.where("not closing").join(F.broadcast(_earlier_ranges(ranges)), "part").select(
        "tx_id", *((F.col(name) + F.col("n_before")).alias(name) for name in ("n", "hour_n", "day_n")),
        *((F.col(name) + F.col("total_before")).alias(name) for name in ("total", "day_total")),
        F.greatest("seconds", first_seconds).alias("seconds"))
    first_there = (landed.groupBy("user_id", "location").agg(F.min(F.struct("tx_time", "tx_id")).alias("first"))
                   .select("first.tx_id", F.lit(True).alias("first_there")))
    cents = F.max("total") - F.max("day_total")
    return totals.unionByName(first_there, allowMissingColumns=True).groupBy("tx_id").agg(
        (F.max("n") - F.max("hour_n")).alias("count_1h"),
        (F.max("n") - F.max("day_n")).alias("count_24h"),
        (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("amount_24h"),
        F.max("seconds").alias("seconds_since_last"),
        F.coalesce(F.max("first_there"), F.lit(False)).alias("new_city"))


PAYER_HISTORY_SQL = f"""
WITH t AS (SELECT tx_id, user_id, amount, tx_time, location FROM bank_transactions WHERE {LANDED_TX_WHERE})
SELECT tx_id,
       count(*) OVER hour - count(*) OVER later AS count_1h,
       count(*) OVER day - count(*) OVER later AS count_24h,
       CAST(sum(amount) OVER day - sum(amount) OVER later AS DECIMAL(20,2)) AS amount_24h,
       CAST(epoch(tx_time) - epoch(lag(tx_time) OVER payer) AS BIGINT) AS seconds_since_last,
       row_number() OVER (PARTITION BY user_id, location ORDER BY tx_time, tx_id) = 1 AS new_city
FROM t
WINDOW payer AS (PARTITION BY user_id ORDER BY tx_time, tx_id),
       hour AS (PARTITION BY user_id ORDER BY tx_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       day AS (PARTITION BY user_id ORDER BY tx_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW),
       later AS (PARTITION BY user_id, tx_time ORDER BY tx_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
