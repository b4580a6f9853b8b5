"""Parallel and pruned reads of the operational tables, JSON record files, and tokens in place of ids."""

import glob
import json
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerflow.functions.tokens import id_of, token
from ledgerflow.operators.key_ranges import in_range, key_ranges, range_sql
from ledgerflow.plans import jobs, sharing
from ledgerflow.schemas import SOURCE_TRANSACTIONS
from ledgerflow.sources.feed import customer_json_records, write_json_record_arrays
from ledgerflow.sources.lake import Lake
from tests.conftest import bag


def test_whole_table_read_keeps_source_types(spark, odd_dir):
    rows = jobs.jdbc_scan(spark, odd_dir)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in SOURCE_TRANSACTIONS]
    assert bag(rows.collect()) == bag(pq.read_table(f"{odd_dir}/bank_transactions.parquet").select(rows.columns).to_pandas(
        types_mapper=None, date_as_object=True).astype(object).where(lambda d: d.notna(), None).itertuples(index=False))


def test_text_ranges_are_even_and_hold_every_row_once(spark, mid_dir):
    accounts = spark.read.parquet(f"{mid_dir}/bank_accounts.parquet")
    n, ranges = accounts.count(), key_ranges(accounts, "account_id", 16)
    report = jobs.split_account_read(spark, mid_dir).orderBy("part_no").collect()
    assert len(report) == len(ranges) == 16 and sum(r.row_count for r in report) == n
    assert max(r.row_count for r in report) <= 2 * n / 16
    assert all(a.last_id < b.first_id for a, b in zip(report, report[1:]))
    later = spark.createDataFrame([(i,) for i in ("", "ACC-1", "Zürich's", "\\%", "￿", ranges[3][1])], "account_id string")
    for row in later.collect():  # ids that come later, some made up to break quoting
        hits = [r for r in ranges if not later.where(F.col("account_id") == F.lit(row.account_id)).where(in_range("account_id", *r)).isEmpty()]
        assert len(hits) == 1
    assert range_sql("id", "a'b", None) == "id >= 'a''b'" and range_sql("id", None, None) == "1 = 1"


def test_fewer_keys_than_ranges(spark):
    ids = spark.createDataFrame([("b",), ("a",), ("c",)], "id string")
    assert key_ranges(ids, "id", 16) == [(None, "b"), ("b", "c"), ("c", None)]
    assert key_ranges(ids.limit(0), "id", 16) == [(None, None)]


def test_json_record_files_hold_every_customer_with_nulls(spark, scratch, odd_dir):
    records = customer_json_records(spark.read.parquet(f"{odd_dir}/bank_customers.parquet"))
    write_json_record_arrays(records, f"{scratch}/json", 100)
    groups = [json.loads(line) for path in glob.glob(f"{scratch}/json/*") for line in open(path, encoding="utf-8")]
    text = next(c for c, kind in records.dtypes if kind == "string")
    assert sorted(json.dumps(r, sort_keys=True) for g in groups for r in g) == sorted(
        json.dumps(json.loads(r[text]), sort_keys=True) for r in records.collect())
    assert max(map(len, groups)) <= 100 and len({tuple(r) for g in groups for r in g}) == 1


def test_merged_files_are_skipped_by_day_and_city(spark, scratch, mid_dir):
    lake = Lake(spark, scratch)
    tx = jobs.conform_transactions(spark, mid_dir)
    lake.write_batch(tx, "transactions", 1)
    lake.record_load("test", "transactions", 1, None, None, 1, 1, 0)
    spark.sparkContext._jsc.hadoopConfiguration().set("parquet.block.row.count.limit", "500")
    try:
        lake.merge_loads("transactions", near=("tx_time", "city"))
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("parquet.block.row.count.limit")
    assert bag(lake.scan("transactions").collect()) == bag(tx.collect())
    day, opened, groups = ("2026-03-10", "2026-03-11"), 0, 0
    for path in glob.glob(f"{lake.segments('transactions')[0]['path']}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            time, city = (meta.row_group(g).column(names.index(c)).statistics for c in ("tx_time", "city"))
            groups += 1
            opened += (time is not None and time.has_min_max and str(time.min) < day[1] and str(time.max) >= day[0]
                       and city.has_min_max and city.min <= "Jakarta" <= city.max)
    assert groups > 40 and 0 < opened < groups / 10


def test_tokens_turn_back_only_with_the_key(spark):
    ids = [*range(-500, 1500), 2 ** 63 - 1, -2 ** 63, 2 ** 32, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = df.select("id", token(F.col("id"), "k").alias("t"), token(F.col("id"), "other").alias("o")).select(
        "*", id_of(F.col("t"), "k").alias("back"), id_of(F.col("t"), "other").alias("wrong")).collect()
    assert all(r.back == r.id for r in rows) and len({r.t for r in rows}) == len(ids)
    assert sum(r.t in (r.id, r.o) or r.wrong == r.id for r in rows if r.id is not None) == 0
    ups = sum(b.t > a.t for a, b in zip(rows[:1999], rows[1:2000]))
    assert 900 < ups < 1100 and rows[-1].t is None


def test_shared_tables_join_on_tokens(spark, scratch, odd_dir):
    t = [spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in ("bank_transactions", "bank_customers", "bank_accounts")]
    sharing.share_tables(*t, scratch + "/shared", "made up for the test")
    paid, people, accounts = (spark.read.parquet(f"{scratch}/shared/{n}") for n in ("transactions", "customers", "accounts"))
    assert not {"name", "user_id", "customer_id"} & {*paid.columns, *people.columns, *accounts.columns}
    assert sorted(r[0] for r in paid.groupBy("person_token").count().select("count").collect()) == sorted(
        r[0] for r in t[0].groupBy("user_id").count().select("count").collect())
    both = accounts.where("person_token IS NOT NULL").join(people, "person_token").count()
    assert both == t[2].join(t[1], "customer_id").count() > 0
    back = paid.select("tx_id", (id_of(F.col("person_token"), "made up for the test") - 1000).alias("user_id"))
    assert bag(back.collect()) == bag(t[0].select("tx_id", "user_id").collect())
    assert isinstance(paid.where("credit_limit IS NOT NULL").first().credit_limit, Decimal)
