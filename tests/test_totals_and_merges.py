"""Stored dashboard totals follow their loads, and merged files hold what the loads held."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.dashboards import transaction_visuals
from ledgerflow.operators.feed_records import validated_feed
from ledgerflow.plans import totals
from ledgerflow.schemas import ANALYTICAL_COLUMNS
from ledgerflow.sources.lake import Lake
from tests.conftest import bag


def test_dashboard_from_totals_equals_the_transactions(spark, scratch, odd_dir):
    feed, merchants = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("feed_lines", "bank_merchants"))
    lake, even = Lake(spark, scratch), F.col("batch_id") % 2 == 0
    totals.add_loads(lake, feed.where(even), merchants)
    first = bag(totals.current_totals(lake).collect())
    totals.add_loads(lake, feed.where(~even), merchants)
    assert not first - bag(totals.current_totals(lake).collect())  # a new load leaves the others alone
    totals.add_loads(lake, feed.where(F.col("batch_id") % 3 == 0), merchants)  # loaded again
    landed = validated_feed(feed, "transactions").where("accepted").withColumnRenamed("city", "location")
    assert bag(totals.dashboard(lake).collect()) == bag(transaction_visuals(landed).collect())
    chosen = landed.join(merchants.where("category = 'GAMING'").select("merchant_id"), "merchant_id", "left_semi")
    assert bag(totals.dashboard(lake, ["GAMING"]).collect()) == bag(transaction_visuals(chosen).collect())
    lake.merge_loads(totals.TOTALS)
    assert bag(totals.dashboard(lake).collect()) == bag(transaction_visuals(landed).collect())


def test_a_batch_loaded_again_without_records_counts_nothing(spark, scratch, odd_dir):
    merchants = spark.read.parquet(f"{odd_dir}/bank_merchants.parquet")
    line = '{"user_id": 1, "merchant_id": 2, "amount": 3, "tx_time": "2026-03-01 09:00:00", "status": "FLAGGED"}'
    lake = Lake(spark, scratch)
    for payload, count in ((line, 1), (line, 1), ("broken", 0), (f"[{line}, {line}]", 2)):
        feed = spark.createDataFrame([(1, 1, "transactions", dt.datetime(2026, 3, 1), payload)],
                                     "line_id bigint, batch_id bigint, feed string, received_at timestamp_ntz, payload string")
        totals.add_loads(lake, feed, merchants)
        assert totals.dashboard(lake).where("visual = 'transaction_count'").first()["value"] == count


def test_every_reader_uses_merged_loads(spark, scratch):
    lake = Lake(spark, scratch)
    columns = ", ".join(f"{n} {t.simpleString()}" for n, t in ANALYTICAL_COLUMNS["merchants"])

    def load(*numbers):
        for n in numbers:
            rows = [(n * 10 + i, f"shop {i}", "GAMING", "LOW", None, None) for i in range(n % 4)]  # every fourth is empty
            lake.write_batch(spark.createDataFrame(rows, columns), "merchants", n)
            lake.record_load("test", "merchants", n, None, None, len(rows), len(rows), 0, dt.datetime(2026, 1, n))

    def state():
        return [bag(lake.scan("merchants", with_batch=True).collect()),
                *(bag(lake.as_of("merchants", dt.datetime(2026, 1, day)).collect()) for day in (1, 3, 5))]

    load(1, 2, 3, 4, 5)
    before = state()
    assert lake.merge_loads("merchants") == 5 and state() == before
    assert len(lake.scan("merchants").inputFiles()) == 1 and lake.merge_loads("merchants") == 0
    load(6, 7)
    lake.write_batch(lake.scan("merchants").limit(2), "merchants", 8)  # not finished
    after = state()
    assert after[1:] == before[1:] and sum(after[0].values()) == sum(before[0].values()) + 2 + 3
    assert len(lake.scan("merchants").inputFiles()) > 1
    assert lake.merge_loads("merchants") == 2 and state() == after
    assert len(lake.scan("merchants").inputFiles()) == 1
    # With a tiny target the merged file is large enough to stay as it is.
    load(8, 9)
    kept = lake.segments("merchants")[0]["path"]
    assert lake.merge_loads("merchants", target_mb=0.001) == 2
    assert kept in [s["path"] for s in lake.segments("merchants")]
