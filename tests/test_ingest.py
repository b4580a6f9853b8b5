"""Incremental loads: laws of cursors, retries, overlap and visibility."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import conform
from ledgerflow.plans import ingest
from ledgerflow.schemas import SOURCE_TRANSACTIONS
from ledgerflow.sources.lake import Lake, create_tables

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def txs(spark, ids, bad=()):
    rows = [(i, 1, 1, Decimal("5.00"), None if i in bad else T0, "OK", None) for i in ids]
    return spark.createDataFrame(rows, SOURCE_TRANSACTIONS)


def test_three_loads_and_a_replay_equal_one_full_load(spark, scratch, small_dir):
    source = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    ids = sorted(r.tx_id for r in source.select("tx_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    inc = Lake(spark, f"{scratch}/inc")
    ingest.sync_table(inc, source.where(F.col("tx_id") <= cut1), "transactions")
    ingest.sync_table(inc, source.where(F.col("tx_id") <= cut2), "transactions")
    ingest.sync_table(inc, source, "transactions")
    again = ingest.sync_table(inc, source, "transactions")
    assert again.batch_id is None and again.cursor_hi == ids[-1]
    full = Lake(spark, f"{scratch}/full")
    r = ingest.sync_table(full, source, "transactions", cursor=None)
    assert r.rows_written + r.rows_rejected == r.rows_read == len(ids)
    a = sorted(map(tuple, inc.scan("transactions").collect()))
    b = sorted(map(tuple, full.scan("transactions").collect()))
    assert a == b
    loads = inc.loads().orderBy("batch_id").collect()
    assert [l.cursor_lo for l in loads] == [None, str(cut1), str(cut2)]


def test_retry_after_unrecorded_write_replaces_its_batch(spark, scratch):
    lake = Lake(spark, scratch)
    source = txs(spark, [1, 2, 3], bad={2})
    # a crash after the write and before the load row: write the batch only
    lake.write_batch(conform.conform_transactions(source), "transactions", 1)
    assert lake.scan("transactions").count() == 0
    ingest.sync_table(lake, source, "transactions")
    assert sorted(r.tx_id for r in lake.scan("transactions").collect()) == [1, 3]
    q = spark.read.parquet(lake.quarantine_path("transactions")).collect()
    assert [(r.source.tx_id, list(r.reasons)) for r in q] == [(2, ["missing:tx_time"])]


def test_customer_names_masked_in_table_and_quarantine(spark, scratch, odd_dir):
    lake = Lake(spark, scratch)
    src = spark.read.parquet(f"{odd_dir}/bank_customers.parquet")
    ingest.sync_table(lake, src, "customers", cursor=None)
    stored = lake.scan("customers")
    assert stored.schema["name"].metadata.get("pii") is True
    q = spark.read.parquet(lake.quarantine_path("customers")).select(F.col("source.name").alias("name"))
    for df in (stored.select("name"), q):
        assert df.where((F.length("name") >= 4) & ~F.col("name").endswith("****")).count() == 0


def test_accounts_retried_after_a_stop_keep_their_refused_rows(spark, scratch, odd_dir, monkeypatch):
    source = spark.read.parquet(f"{odd_dir}/bank_accounts.parquet")
    clean, stopped = Lake(spark, f"{scratch}/clean"), Lake(spark, f"{scratch}/stopped")
    want = ingest.sync_table(clean, source, "accounts")
    with monkeypatch.context() as m:
        m.setattr(Lake, "record_load", lambda *a, **b: 1 / 0)  # stopped just before the load row
        with pytest.raises(ZeroDivisionError):
            ingest.sync_table(stopped, source, "accounts")
    assert ingest.sync_table(stopped, source, "accounts") == want and want.rows_rejected > 0

    def refused(lake):
        return sorted((r.source.account_id, r.reasons) for r in lake.quarantined("accounts").collect())

    assert refused(stopped) == refused(clean)
    assert ingest.sync_table(stopped, source, "accounts").rows_read == 0


def test_catch_up_loads_laws(spark, scratch, small_dir):
    lake = Lake(spark, scratch)
    source = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    results = ingest.catch_up_loads(lake, source, batch_rows=1000)
    total = source.count()
    assert sum(r.rows_read for r in results) == total
    assert all(r.rows_read <= 1000 for r in results)
    for prev, nxt in zip(results, results[1:]):
        assert nxt.cursor_lo == prev.cursor_hi
    assert ingest.catch_up_loads(lake, source, batch_rows=1000) == []
    full = Lake(spark, f"{scratch}/full")
    ingest.sync_table(full, source, "transactions", cursor=None)
    assert sorted(map(tuple, lake.scan("transactions").collect())) == \
        sorted(map(tuple, full.scan("transactions").collect()))


def test_table_append_retry_keeps_each_key_once(spark, scratch):
    lake = Lake(spark, scratch)
    out = ingest.append_in_batches(lake, txs(spark, [1, 2, 3, 4, 5]), batch_rows=2)
    assert sorted((r.tx_id, r._batch_id) for r in out.collect()) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)]


def test_create_tables_is_repeatable(spark, scratch):
    first = create_tables(spark, scratch, namespace="ledger_test")
    spark.sql("INSERT INTO ledger_test.merchants VALUES (1, 'a', 'b', 'c', 'd', TIMESTAMP_NTZ'2026-01-01', 1)")
    second = create_tables(spark, scratch, namespace="ledger_test")
    assert first.collect() == second.collect() and first.count() == 26
    assert spark.table("ledger_test.merchants").count() == 1
