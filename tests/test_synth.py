"""Synthesis: repeatable whatever the partitioning, shares within tolerance, ranges hold."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerflow.operators import synth

START = dt.datetime(2026, 1, 1)


def within(share, p, n, k=4.0):
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n)


def test_same_rows_whatever_the_partitioning(spark):
    a = synth.synth_accounts(spark, 2000, 7, START)
    b = synth.synth_accounts(spark, 2000, 7, START).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_transaction_shares_and_rules(spark):
    n = 100_000
    df = synth.synth_transactions(spark, n, 42, START)
    row = df.agg(F.count_if(F.col("amount") > 10000).alias("large"),
                 F.count_if(F.col("status") == "FLAGGED").alias("flagged"),
                 F.count_if(F.col("status") == "COMPLETED").alias("completed"),
                 F.count_if((F.col("amount") > 10000) & (F.col("status") != "FLAGGED")).alias("rule_broken"),
                 F.min("user_id"), F.max("user_id"), F.min("amount"), F.max("amount")).first()
    assert within(row["large"] / n, 0.10, n)
    assert within(row["flagged"] / n, 0.28, n) and within(row["completed"] / n, 0.54, n)
    assert row["rule_broken"] == 0 and row[4] == 1 and row[5] == 50
    assert float(row[6]) >= 10 and float(row[7]) <= 50000


def test_account_ids_unique_and_statuses(spark):
    n = 100_000
    df = synth.synth_accounts(spark, n, 3, START)
    assert df.select("account_id").distinct().count() == n
    assert df.where(F.length("account_id") != 20).count() == 0
    shares = {r.status: r["count"] / n for r in df.groupBy("status").count().collect()}
    assert within(shares["FROZEN"], 0.02, n) and within(shares["ACTIVE"], 0.784, n)
    cur = {r.currency: r["count"] / n for r in df.groupBy("currency").count().collect()}
    assert within(cur["SGD"], 0.7, n) and within(cur["MYR"], 0.1, n)


def test_customers_and_merchants_ranges(spark):
    c = synth.synth_customers(spark, 5000, 1, START)
    assert c.where((F.col("age") < 18) | (F.col("age") > 75)).count() == 0
    assert c.select("credit_limit").distinct().count() == 5
    m = synth.synth_merchants(spark, 5000, 1, START)
    pairs = m.select("category", "merchant_name").distinct().collect()
    by_name = {}
    for p in pairs:
        by_name.setdefault(p.merchant_name, set()).add(p.category)
    assert all(len(v) == 1 for v in by_name.values()) and len(by_name) == 18
