"""Merged files hold the same table as the loads before, at every load time."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.feed_records import validated_feed
from ledgerflow.plans import compaction
from ledgerflow.sources.lake import BATCH_COL, Lake
from tests.conftest import bag

TABLE = "landed"


def rows(lake, as_of=None):
    return bag(compaction.read_loads(lake, TABLE, as_of).select("line_id", "item", "batch_id", "amount", "tx_time", BATCH_COL).collect())


def test_merging_changes_files_only(spark, scratch, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/feed_lines.parquet").where("received_at < '2026-01-20'")
    cut, middle = dt.datetime(2026, 1, 15, 12), dt.datetime(2026, 1, 9, 7, 30)
    lake = Lake(spark, scratch)
    compaction.land_by_hour(lake, feed.where(F.col("received_at") < F.lit(cut)), TABLE)
    before = rows(lake), rows(lake, middle)
    report = compaction.compact_landed(lake, TABLE).collect()
    assert (rows(lake), rows(lake, middle)) == before and sum(before[1].values()) < sum(before[0].values())
    assert sum(r.records for r in report) == sum(before[0].values())
    assert all(r.files_after == 1 <= r.files_before for r in report) and any(r.files_before > 1 for r in report)
    assert compaction.merge_files(lake, TABLE) == 0

    # The rest of a merged day comes later; a load that never finished stays apart and unseen.
    compaction.land_by_hour(lake, feed.where(F.col("received_at") >= F.lit(cut)), TABLE)
    lake.write_batch(lake.scan_all_batches(TABLE).drop(BATCH_COL).limit(5), TABLE, 10 ** 6)
    accepted = validated_feed(feed, "transactions").where("accepted").count()
    whole = rows(lake)
    assert sum(whole.values()) == accepted
    assert compaction.merge_files(lake, TABLE) > 0 and rows(lake) == whole and rows(lake, middle) == before[1]
    assert compaction.merge_files(lake, TABLE) == 0
