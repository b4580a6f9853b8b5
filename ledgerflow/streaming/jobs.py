"""Streaming jobs: feed sync, live dashboard counts, scoring as rows arrive, two-store fan-out.

Sources are file streams over landed Parquet.  Each job keeps its progress in a
checkpoint folder; sinks are either Spark's file sink (exactly-once through its
metadata log) or ``foreachBatch`` writes keyed by the micro-batch id, so a
replayed micro-batch rewrites its own partition instead of adding rows.
Redelivered feed lines are told by their ``line_id``: the ids seen so far are keyed state
that Spark keeps in RocksDB on the executors and saves with the checkpoint.  A
micro-batch looks up its own ids only, so it takes as long after a year as on the first
day, and neither a late first delivery is lost nor a late copy counted.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.conform import landed_transactions
from ledgerflow.operators.feed_records import (explode_records, landed_columns, quarantine_rows,
                                               validate_records)
from ledgerflow.operators.keys import ARRIVAL_ORDER, assign_consecutive_keys
from ledgerflow.plans.ingest import reject_counts
from ledgerflow.plans.model import decision, score
from ledgerflow.session import materialize, path_exists
from ledgerflow.sources.lake import Lake

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of a stream that did not come before, however late they arrive."""
    return lines.dropDuplicates(["line_id"])


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_in_rocksdb(spark: SparkSession):
    """Streams started inside keep their state in RocksDB; the session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run(spark: SparkSession, writer, checkpoint: str, available_now: bool, processing_time: str):
    """Start a stream; with ``available_now``, wait until it has handled all that landed."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with _state_in_rocksdb(spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_sync(spark: SparkSession, feed_folder: str, lake_root: str, checkpoint: str,
                feed: str = "transactions", glob: str | None = None,
                available_now: bool = True, processing_time: str = "5 seconds"):
    """Keep landing one feed's records in the analytical table, validated and typed.

    Each micro-batch becomes load batch ``epoch + 1``: accepted records go to
    ``feed_<feed>`` under that batch id, rejects to quarantine, then a load row.
    """
    lake = Lake(spark, lake_root)
    target = f"feed_{feed}"
    lines = first_deliveries(file_stream(spark, feed_folder, FEED_SCHEMA, glob).where(F.col("feed") == feed))

    def land(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_id + 1
        # Written once, as its state may be used up only once.
        v = validate_records(explode_records(materialize(batch, "micro-batch")), feed).persist()
        try:
            counts = v.agg(F.count("*").alias("n"), F.count_if("accepted").alias("ok"),
                           F.count_if(F.col("item") <= 1).alias("lines")).first()
            keep = ["line_id", "item", "batch_id", "received_at", *landed_columns(feed)]
            lake.write_batch(v.where("accepted").select(*keep), target, batch_id)
            lake.write_quarantine(quarantine_rows(v, feed), target, batch_id)
            if lake.recorded_load(target, batch_id) is None:
                lake.record_load("feed_lines", target, batch_id, None, None,
                                 counts["lines"], counts["ok"], counts["n"] - counts["ok"])
        finally:
            v.unpersist()

    return _run(spark, lines.writeStream.foreachBatch(land), checkpoint, available_now, processing_time)


MASTER_FEEDS = ("customers", "merchants", "accounts")


def stream_master_feeds(spark: SparkSession, feed_folder: str, lake_root: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "5 seconds") -> list:
    """Keep landing the customers, merchants and accounts feeds, each as a stream with its own table and checkpoint."""
    return [stream_sync(spark, feed_folder, lake_root, f"{checkpoint}/{feed}", feed, None, available_now, processing_time)
            for feed in MASTER_FEEDS]


def stream_quarantine_report(spark: SparkSession, feed_folder: str, out_root: str, checkpoint: str,
                             glob: str | None = None, available_now: bool = True,
                             processing_time: str = "5 seconds"):
    """Keep per-feed, per-reason reject counts current as feed lines land.

    Lines that came before are dropped; each micro-batch writes the counts of its new lines under ``epoch=<id>``, replacing them if
    the micro-batch is replayed, so ``quarantine_counts`` never counts a line twice.
    """
    lines = first_deliveries(file_stream(spark, feed_folder, FEED_SCHEMA, glob))

    def count(batch: DataFrame, epoch_id: int) -> None:
        records = explode_records(materialize(batch, "micro-batch")).persist()
        try:
            reject_counts(records).write.mode("overwrite").parquet(f"{out_root}/epoch={epoch_id}")
        finally:
            records.unpersist()

    return _run(spark, lines.writeStream.foreachBatch(count), checkpoint, available_now, processing_time)


def quarantine_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The running reject counts: the per-micro-batch counts summed per feed and reason."""
    return (spark.read.parquet(out_root).groupBy("feed", "reason")
            .agg(F.sum("records").cast("bigint").alias("records")))


def dashboard_pairs(tx: DataFrame) -> DataFrame:
    """Each landed transaction as its (metric, label) contributions: its status, and its city when flagged."""
    landed = landed_transactions(tx)
    pairs = F.array(
        F.struct(F.lit("status").alias("metric"), F.col("status").alias("label")),
        F.when(F.col("status") == "FLAGGED",
               F.struct(F.lit("flagged_city").alias("metric"), F.col("location").alias("label"))))
    return landed.select(F.explode(F.array_compact(pairs)).alias("p")).select("p.metric", "p.label")


def stream_dashboard(spark: SparkSession, tx_folder: str, out_path: str, checkpoint: str,
                     schema: T.StructType, glob: str | None = None, available_now: bool = True,
                     processing_time: str = "5 seconds"):
    """Running status and flagged-city counts; state is one row per (metric, label).

    One stateful aggregate in complete mode; each micro-batch rewrites the
    small result table, and the checkpoint keeps the counts across restarts.
    """
    counts = dashboard_pairs(file_stream(spark, tx_folder, schema, glob)).groupBy("metric", "label") \
        .agg(F.count("*").alias("count"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_path)

    return _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now, processing_time)


def scoring_rows(tx: DataFrame, customers: DataFrame, offset: int) -> DataFrame:
    """Transactions joined to their customers with the features the model reads."""
    t = tx.where(F.col("amount").isNotNull() & F.col("tx_time").isNotNull()).select(
        "tx_id", F.col("amount").cast("double").alias("amount"), F.hour("tx_time").cast("int").alias("tx_hour"),
        (F.col("user_id").cast("bigint") + F.lit(int(offset))).alias("_ckey"))
    c = customers.where(F.col("age").isNotNull() & F.col("credit_limit").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("_ckey"), "age",
        F.col("credit_limit").cast("double").alias("credit_limit"))
    return t.join(c, "_ckey", "inner").drop("_ckey")


def score_and_decide(model: PipelineModel, rows: DataFrame) -> DataFrame:
    status, explanation = decision()
    return score(model, rows).select("tx_id", "prediction", "fraud_probability", status, explanation)


def stream_scoring(spark: SparkSession, tx_folder: str, customers: DataFrame, model: PipelineModel,
                   offset: int, out_path: str, checkpoint: str, schema: T.StructType,
                   glob: str | None = None, available_now: bool = True, processing_time: str = "5 seconds"):
    """Score transactions as they land; the model and offset are fixed when the stream starts."""
    scored = score_and_decide(model, scoring_rows(file_stream(spark, tx_folder, schema, glob), customers, offset))
    return _run(spark, scored.writeStream.format("parquet").option("path", out_path), checkpoint, available_now, processing_time)


def stream_late_scores(spark: SparkSession, tx_folder: str, customer_folder: str, tx_schema: T.StructType,
                       customer_schema: T.StructType, model: PipelineModel, offset: int, out_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "5 seconds"):
    """Score every transaction once both it and its customer have landed, in whatever order.

    Customers, and only those transactions that came before their customer, are stored beside the
    stream's progress, in a folder for each micro-batch.  A micro-batch joins its transactions to all
    customers so far, and its new customers to the transactions that wait, as long as that takes.  A
    customer's first record counts.  A replayed micro-batch rewrites its own folders and leaves out the
    transactions that it had scored.
    """
    tx = file_stream(spark, tx_folder, tx_schema).where("amount is not null and tx_time is not null and user_id is not null").select(
        (F.col("user_id").cast("bigint") + int(offset)).alias("_customer"), "tx_id", F.col("amount").cast("double").alias("amount"),
        "tx_time")
    people = file_stream(spark, customer_folder, customer_schema).where(
        "customer_id is not null and age is not null and credit_limit is not null and created_at is not null").select(
        F.col("customer_id").cast("bigint").alias("_customer"), "age", F.col("credit_limit").cast("double").alias("credit_limit"),
        "created_at")

    def score_ready(batch: DataFrame, epoch_id: int) -> None:
        def stored(name: str, columns: list[str]) -> DataFrame:
            schema = T.StructType([*batch.select(columns).schema, T.StructField("epoch", T.LongType())])
            return batch.sparkSession.read.schema(schema).parquet(f"{checkpoint}/{name}")

        replayed = path_exists(spark, f"{checkpoint}/customers/epoch={epoch_id}")
        landed = batch.where("created_at is not null").select(people.columns)
        if epoch_id > 0:
            known = stored("customers", people.columns).where(F.col("epoch") < epoch_id)
            landed = landed.join(known, "_customer", "left_anti")
        landed.write.mode("overwrite").parquet(f"{checkpoint}/customers/epoch={epoch_id}")
        customers = stored("customers", people.columns).where(F.col("epoch") <= epoch_id)

        rows = batch.where("tx_time is not null").select(tx.columns).join(customers.drop("epoch"), "_customer", "left")
        if epoch_id > 0:
            waiting = stored("waiting", tx.columns).where(F.col("epoch") < epoch_id).drop("epoch")
            rows = rows.unionByName(waiting.join(customers.where(F.col("epoch") == epoch_id).drop("epoch"), "_customer"))
        rows = materialize(rows, "micro-batch")
        rows.where("created_at is null").select(tx.columns).write.mode("overwrite").parquet(f"{checkpoint}/waiting/epoch={epoch_id}")

        ready = rows.where("created_at is not null").withColumn("tx_hour", F.hour("tx_time").cast("int"))
        if replayed and path_exists(spark, out_path):
            ready = ready.join(batch.sparkSession.read.schema("tx_id bigint").parquet(out_path), "tx_id", "left_anti")
        score(model, ready).select(
            "tx_id", F.greatest("tx_time", "created_at").alias("ready_at"), (F.col("created_at") > F.col("tx_time")).alias("waited"),
            "prediction", "fraud_probability").write.mode("append").parquet(out_path)

    arrivals = tx.unionByName(people, allowMissingColumns=True)
    return _run(spark, arrivals.writeStream.foreachBatch(score_ready), checkpoint, available_now, processing_time)


def stream_fanout(spark: SparkSession, feed_folder: str, lake_root: str, store, store_table: str,
                  key_base: int, checkpoint: str, glob: str | None = None,
                  available_now: bool = True, processing_time: str = "5 seconds"):
    """Send every accepted transaction record to the operational store and the analytical table.

    Keys are ``key_base`` plus the record's rank among all accepted records in
    arrival order: a micro-batch goes on from the last key in the load row of the one
    before, so a replay reproduces the same keys and the store's key check skips them.  An amount too large for the operational column is
    null there; the record is listed in quarantine with its amount.
    """
    lake = Lake(spark, lake_root)
    target = "fanout_transactions"
    operational_amount = F.col("amount").try_cast("decimal(10,2)")
    lines = first_deliveries(file_stream(spark, feed_folder, FEED_SCHEMA, glob).where(F.col("feed") == "transactions"))

    def fan_out(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_id + 1
        before = lake.recorded_load(target, batch_id - 1)
        last_key = int(key_base) if before is None else int(before["cursor_hi"])
        v = validate_records(explode_records(materialize(batch, "micro-batch")), "transactions").where("accepted")
        keyed = assign_consecutive_keys(v, last_key, out="tx_id", order=ARRIVAL_ORDER)
        rows = keyed.select("tx_id", "line_id", "item", *landed_columns("transactions")).persist()
        try:
            written = rows.count()
            store.append(rows.select("tx_id", F.col("user_id").cast("bigint").alias("user_id"),
                                     F.col("merchant_id").cast("bigint").alias("merchant_id"),
                                     operational_amount.alias("amount"), "tx_time", "status",
                                     F.col("city").alias("location")), store_table, "tx_id")
            lake.write_batch(rows, target, batch_id)
            lake.write_quarantine(rows.where(F.col("amount").isNotNull() & operational_amount.isNull())
                                  .withColumn("reasons", F.array(F.lit("range:amount"))), target, batch_id)
            if lake.recorded_load(target, batch_id) is None:
                lake.record_load("feed_lines", target, batch_id, last_key, last_key + written, written, written, 0)
        finally:
            rows.unpersist()

    return _run(spark, lines.writeStream.foreachBatch(fan_out), checkpoint, available_now, processing_time)
