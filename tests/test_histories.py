"""Histories that grow: account versions in several loads, and payers whose rows are cut into many ranges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import payers
from ledgerflow.operators.payers import payer_history
from ledgerflow.plans import account_history as versions
from ledgerflow.session import materialize
from ledgerflow.sources.lake import Lake
from tests.conftest import bag, duck

ACCOUNTS = ("account_id string, customer_id bigint, account_type string, balance decimal(15,2), currency string, "
            "status string, opened_at timestamp_ntz")
EDITS = ("edit_id bigint, branch string, account_id string, op string, edited_at timestamp_ntz, customer_id bigint, "
         "account_type string, balance decimal(15,2), currency string, status string")
TX = "tx_id bigint, user_id bigint, merchant_id bigint, amount decimal(10,2), tx_time timestamp_ntz, status string, location string"
DAY = dt.datetime(2026, 5, 1)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def edit(number, account, op, seconds, balance=None, status=None, kind=None):
    return (number, "b", account, op, at(seconds), None, kind, None if balance is None else Decimal(balance), None, status)


def test_loads_in_steps_give_the_history_of_one_load(spark, mid_dir, scratch):
    edits = spark.read.parquet(f"{mid_dir}/branch_edits.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    versions.start_history(lake, spark.read.parquet(f"{mid_dir}/bank_accounts.parquet"))
    closed = None
    for until in ("2026-04-20", "2026-05-15", "2026-07-02"):
        versions.add_changes(lake, edits.where(F.col("edited_at") < F.lit(until).cast("timestamp_ntz")))
        periods = bag(versions.account_periods(lake).where("valid_to is not null").collect())
        assert closed is None or not closed - periods, "a closed period changed"
        closed = periods
    got = bag(versions.account_periods(lake).collect())
    assert got == bag(duck(mid_dir).execute(versions.ACCOUNT_HISTORY_SQL).fetchall())
    loads = lake.loads().count()
    versions.add_changes(lake, edits)
    assert lake.loads().count() == loads and bag(versions.account_periods(lake).collect()) == got


def test_edits_of_one_moment_count_together(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    accounts = [("a", 1, "SAVINGS", Decimal(10), "SGD", "ACTIVE", DAY), ("b", 2, None, None, None, None, None)]
    versions.start_history(lake, spark.createDataFrame(accounts, ACCOUNTS))
    versions.add_changes(lake, spark.createDataFrame([
        edit(2, "a", "delete", 10), edit(1, "a", "UPDATE", 10, balance=99),       # the deletion is last
        edit(3, "a", "UPDATE", 20, balance=50),                                   # ignored: the account is absent
        edit(4, "a", "INSERT", 30, kind="CREDIT"), edit(5, "a", "Update", 30, status="FROZEN"),
        edit(6, "b", "UPDATE", 10), edit(7, "b", "MERGE", 20, balance=1),         # nothing changes
        edit(8, "c", "UPDATE", 10, balance=1)], EDITS))
    got = {(r.account_id, r.valid_from): r for r in versions.account_periods(lake).collect()}
    assert set(got) == {("a", None), ("a", at(30)), ("b", None)}
    assert got["a", None].valid_to == at(10) and got["a", None].balance == 10
    new = got["a", at(30)]
    assert (new.valid_to, new.account_type, new.balance, new.status, new.opened_at) == (None, "CREDIT", None, "FROZEN", at(30))
    assert got["b", None].valid_to is None


def test_a_stopped_load_of_changes_is_repeated(spark, scratch, monkeypatch):
    lake = Lake(spark, f"{scratch}/lake")
    versions.start_history(lake, spark.createDataFrame([("a", 1, "SAVINGS", Decimal(10), "SGD", "ACTIVE", DAY)], ACCOUNTS))
    edits = spark.createDataFrame([edit(1, "a", "UPDATE", 5, balance=20)], EDITS)
    with monkeypatch.context() as stopped:
        stopped.setattr(Lake, "record_load", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.add_changes(lake, edits)
    assert versions.account_periods(lake).count() == 1
    versions.add_changes(lake, edits)
    assert [(r.valid_to, r.balance) for r in versions.account_periods(lake).orderBy("valid_from").collect()] == [
        (at(5), 10), (None, 20)]


def by_hand(rows):
    landed = sorted((r for r in rows if None not in r[1:6]), key=lambda r: (r[4], r[0]))
    out = {}
    for i, (tx_id, user, _, _, time, _, place) in enumerate(landed):
        earlier = [r for r in landed[:i] if r[1] == user]
        day = [r for r in earlier if time - r[4] <= dt.timedelta(days=1)]
        hour = [r for r in day if time - r[4] <= dt.timedelta(hours=1)]
        since = int((time - earlier[-1][4]).total_seconds()) if earlier else None
        out[tx_id] = (len(hour), len(day), sum((r[3] for r in day), Decimal(0)), since, place not in {r[6] for r in earlier})
    return out


def test_a_payer_cut_into_ranges_keeps_the_whole_history(spark):
    # one payer holds most rows; times repeat, and spans begin exactly at other transactions
    rows = [(i, 1 if i % 5 else i % 7, 3, Decimal(i * 37 % 1000 - 50) / 4, at(i * 7919 % 400 * 900),
             "FLAGGED", (None, "", "Manila", "manila")[i * i % 11 % 4]) for i in range(600)]
    rows += [(1000, None, 3, Decimal(1), DAY, "X", "a"), (1001, 1, 3, None, DAY, "X", "new"), (1002, 1, 3, Decimal(1), None, "X", "a")]
    got = {r[0]: tuple(r[1:]) for r in payer_history(spark.createDataFrame(rows, TX)).collect()}
    assert got == by_hand(rows)


def test_no_transactions_have_no_history(spark):
    assert payer_history(spark.createDataFrame([], TX)).collect() == []


def test_transactions_of_quiet_payers_are_stored_once(spark, monkeypatch):
    stored = []

    def kept(df, label):
        stored.append(materialize(df, label))
        return stored[-1]

    monkeypatch.setattr(payers, "materialize", kept)
    rows = [(i, i % 500, 3, Decimal(i), at(i * 3600), "X", "a") for i in range(2000)]
    got = {r[0]: tuple(r[1:]) for r in payer_history(spark.createDataFrame(rows, TX)).collect()}
    assert got == by_hand(rows)
    # a range may begin between a transaction and its spans, and one row closes each range
    assert sum(df.count() for df in stored) < 1.1 * len(rows)


def test_repeated_and_missing_ids_give_one_row_each(spark):
    rows = [(i, 1, 3, Decimal(10), at(100 * i), "X", "a") for i in (1, 1, 2, 2)]
    rows += [(None, 2, 3, Decimal(5), at(0), "X", None), (None, 2, 3, Decimal(5), at(50), "X", None)]
    got = {r[0]: tuple(r[1:]) for r in payer_history(spark.createDataFrame(rows, TX)).collect()}
    assert got == {1: (1, 1, Decimal(10), 0, True), 2: (3, 3, Decimal(30), 100, False), None: (1, 1, Decimal(5), 50, True)}
