"""Streams equal batch runs, and restarts from the checkpoint neither lose nor repeat rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from ledgerflow.operators import dashboards
from ledgerflow.operators.feed_records import landed_columns, validated_feed
from ledgerflow.plans.model import FEATURES
from ledgerflow.sources.lake import Lake
from ledgerflow.streaming import jobs as streams
from tests.conftest import bag


def land(df, folder, name):
    """Land one more file in ``folder``, as a producer does (``name`` only labels the step)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_sync_restart_equals_batch(spark, scratch, small_dir):
    feed = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    landing = f"{scratch}/landing"
    land(feed.where(F.col("batch_id") <= cut), landing, "part1")
    streams.stream_sync(spark, landing, f"{scratch}/lake", f"{scratch}/ck")
    # a restart with a new file and a redelivered copy of the first one
    land(feed.where(F.col("batch_id") > cut), landing, "part2")
    land(feed.where(F.col("batch_id") <= cut).orderBy("line_id").limit(50), landing, "part3")
    streams.stream_sync(spark, landing, f"{scratch}/lake", f"{scratch}/ck")
    streams.stream_sync(spark, landing, f"{scratch}/lake", f"{scratch}/ck")
    got = Lake(spark, f"{scratch}/lake").scan("feed_transactions")
    want = validated_feed(feed, "transactions").where("accepted")
    cols = ["line_id", "item", "user_id", "merchant_id", "amount", "tx_time", "status", "city"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_stream_dashboard_equals_batch(spark, scratch, small_dir):
    tx = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    landing = f"{scratch}/landing"
    land(tx.where("tx_id % 2 = 0"), landing, "a")
    streams.stream_dashboard(spark, landing, f"{scratch}/out", f"{scratch}/ck", tx.schema)
    land(tx.where("tx_id % 2 = 1"), landing, "b")
    streams.stream_dashboard(spark, landing, f"{scratch}/out", f"{scratch}/ck", tx.schema)
    got = {(r.metric, r.label): r["count"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {("status", r.status): r.transaction_count for r in dashboards.status_breakdown(tx).collect()}
    want.update({("flagged_city", r.city): r.flagged_count for r in dashboards.flagged_by_city(tx).collect()})
    assert got == want


def test_stream_quarantine_report_restart_equals_batch(spark, scratch, odd_dir):
    from ledgerflow.plans.ingest import quarantine_report
    feed = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    landing = f"{scratch}/landing"
    land(feed.where(F.col("batch_id") <= cut), landing, "part1")
    streams.stream_quarantine_report(spark, landing, f"{scratch}/counts", f"{scratch}/ck")
    # a restart with the rest of the lines and a redelivered copy of some early ones
    land(feed.where(F.col("batch_id") > cut), landing, "part2")
    land(feed.where(F.col("batch_id") <= cut).orderBy("line_id").limit(50), landing, "part3")
    streams.stream_quarantine_report(spark, landing, f"{scratch}/counts", f"{scratch}/ck")
    got = streams.quarantine_counts(spark, f"{scratch}/counts")
    want = quarantine_report(feed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_first_delivery_lands_however_late_it_comes(spark, scratch, small_dir):
    feed = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    lines = validated_feed(feed, "transactions").where("accepted").select("line_id").distinct().limit(3).collect()
    day = {r.line_id: d for r, d in zip(lines, (90, 91, 0))}  # received on these days, in this order of arrival
    for line_id, d in [*day.items(), (lines[2].line_id, 0)]:
        land(feed.where(F.col("line_id") == line_id).limit(1).withColumn(
            "received_at", F.lit(dt.datetime(2026, 1, 1) + dt.timedelta(days=d)).cast("timestamp_ntz")), f"{scratch}/landing", "late")
        streams.stream_sync(spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ck")
    landed = Lake(spark, f"{scratch}/lake").scan("feed_transactions")
    assert sorted({r.line_id for r in landed.collect()}) == sorted(day)
    assert landed.count() == landed.select("line_id", "item").distinct().count()


def test_streams_read_tables_that_are_folders(spark, scratch, small_dir):
    from ledgerflow.plans import jobs
    for name in ("feed_lines", "bank_transactions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    for job in (jobs.stream_sync, jobs.stream_quarantine_report, jobs.stream_dashboard, jobs.stream_fanout):
        one, many = job(spark, small_dir), job(spark, f"{scratch}/tables")
        assert one.count() > 0 and sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_a_replayed_micro_batch_changes_nothing(spark, scratch, small_dir):
    """The checkpoint forgets that a micro-batch was finished, as after a stop between its writes and its commit."""
    feed = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    land(feed, f"{scratch}/landing", "a")
    args = (spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ck")
    streams.stream_sync(*args)
    lake = Lake(spark, f"{scratch}/lake")
    before, loads = bag(lake.scan("feed_transactions").collect()), bag(lake.loads().collect())
    for name in ("0", ".0.crc"):
        os.rename(f"{scratch}/ck/commits/{name}", f"{scratch}/{name}-forgotten")
    streams.stream_sync(*args)
    assert bag(lake.scan("feed_transactions").collect()) == before and bag(lake.loads().collect()) == loads


def test_master_feeds_land_once_and_masked(spark, scratch, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    land(feed, f"{scratch}/landing", "a")
    args = (spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ck")
    streams.stream_master_feeds(*args)
    land(feed.limit(200), f"{scratch}/landing", "copies")
    streams.stream_master_feeds(*args)
    lake = Lake(spark, f"{scratch}/lake")
    for name in streams.MASTER_FEEDS:
        checked = validated_feed(feed, name)
        columns = ["line_id", "item", *landed_columns(name)]
        landed = lake.scan(f"feed_{name}")
        assert bag(landed.select(columns).collect()) == bag(checked.where("accepted").select(columns).collect())
        assert lake.quarantined(f"feed_{name}").count() == checked.where("not accepted").count() > 0
    assert lake.scan("feed_customers").where("length(name) >= 4 AND NOT endswith(name, '****')").isEmpty()


TX = "tx_id bigint, user_id bigint, merchant_id bigint, amount decimal(10,2), tx_time timestamp_ntz, status string, location string"
CUSTOMERS = "customer_id bigint, name string, age int, credit_limit decimal(10,2), risk_profile string, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def amount_model(spark):
    """A forest that calls large amounts fraud."""
    rows = [(float(a), 30 + a % 40, 5000.0 * (1 + a % 3), a % 24, int(a > 500)) for a in range(0, 1000, 5)]
    features = spark.createDataFrame(rows, "amount double, age int, credit_limit double, tx_hour int, label int")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            RandomForestClassifier(numTrees=5, seed=1, labelCol="label")]).fit(features)


def test_scores_are_the_same_whichever_side_lands_first(spark, scratch, amount_model):
    hour = [dt.datetime(2026, 1, 1, h) for h in range(24)]
    tx = spark.createDataFrame([(i, i % 7, 1, None if i == 20 else Decimal(i * 40), None if i == 21 else hour[i % 24], "OK", None)
                                for i in range(24)], TX)
    people = spark.createDataFrame([(1000 + u, "made up", None if u == 5 else 40, Decimal(9000), "LOW", hour[10]) for u in range(6)],
                                   CUSTOMERS)
    results = []
    for first in ("tx", "people", "mixed"):
        root = f"{scratch}/{first}"
        steps = {"tx": [(tx, "t"), (people, "c")], "people": [(people, "c"), (tx, "t")],
                 "mixed": [(tx.where("tx_id < 9"), "t"), (people.where("customer_id < 1003"), "c"), (tx.where("tx_id >= 9"), "t"),
                           (people.where("customer_id >= 1003"), "c")]}[first]
        for side in ("t", "c"):
            (tx if side == "t" else people).limit(0).write.parquet(f"{root}/{side}")
        for rows, side in steps:
            land(rows, f"{root}/{side}", "part")
            streams.stream_late_scores(spark, f"{root}/t", f"{root}/c", tx.schema, people.schema, amount_model, 1000,
                                       f"{root}/out", f"{root}/ck")
        results.append(sorted(map(tuple, spark.read.parquet(f"{root}/out").collect())))
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == [i for i in range(24) if i % 7 < 5 and i not in (20, 21)]
    assert all(r[1] == max(hour[r[0] % 24], hour[10]) and r[2] == (r[0] % 24 < 10) for r in results[0])


def test_only_transactions_without_their_customer_wait(spark, scratch, amount_model):
    """Made-up rows.  The last micro-batch is run again, as after a stop before its commit: no score is doubled."""
    day = dt.datetime(2026, 1, 1)
    tx = spark.createDataFrame([(i, i % 4, 1, Decimal(i), day, "OK", None) for i in range(40)], TX)
    people = spark.createDataFrame([(1000 + u, "made up", 40, Decimal(9000), "LOW", day) for u in range(4)], CUSTOMERS)
    args = (spark, f"{scratch}/t", f"{scratch}/c", tx.schema, people.schema, amount_model, 1000, f"{scratch}/out", f"{scratch}/ck")
    land(tx, f"{scratch}/t", "all")
    land(people.where("customer_id < 1003"), f"{scratch}/c", "most")
    streams.stream_late_scores(*args)
    assert sorted(r.tx_id for r in spark.read.parquet(f"{scratch}/ck/waiting").collect()) == list(range(3, 40, 4))
    assert spark.read.parquet(f"{scratch}/out").count() == 30
    land(people, f"{scratch}/c", "all, most of them again")
    streams.stream_late_scores(*args)
    for name in ("1", ".1.crc"):
        os.rename(f"{scratch}/ck/commits/{name}", f"{scratch}/{name}-forgotten")
    streams.stream_late_scores(*args)
    assert sorted(r.tx_id for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(40))


def test_scoring_stream_equals_batch_scores(spark, scratch, amount_model, small_dir):
    tx, people = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("bank_transactions", "bank_customers"))
    for part in ("tx_id % 2 = 0", "tx_id % 2 = 1"):
        land(tx.where(part), f"{scratch}/landing", part)
        streams.stream_scoring(spark, f"{scratch}/landing", people, amount_model, 1000, f"{scratch}/out", f"{scratch}/ck", tx.schema)
    want = streams.score_and_decide(amount_model, streams.scoring_rows(tx, people, 1000))
    got = spark.read.parquet(f"{scratch}/out")
    assert bag(got.collect()) == bag(want.collect()) and got.where("status = 'FLAGGED'").count() > 0
