"""Refreshes and published branches appear at once; master feeds are inserted once; models stay in their bounds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.dashboards import banking_dashboard, cross_filtered_dashboard
from ledgerflow.plans import credit, model, releases
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import Tables
from tests.conftest import bag

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def sources(spark, folder):
    t = Tables(spark, folder)
    return {"transactions": t.transactions, "customers": t.customers, "merchants": t.merchants, "accounts": t.accounts}


def test_refresh_releases_all_tables_or_none(spark, scratch, small_dir):
    lake, tables = Lake(spark, scratch), sources(spark, small_dir)
    with pytest.raises(Exception):
        releases.refresh_lakehouse(lake, tables | {"accounts": tables["accounts"].drop("balance")})
    assert releases.read_released(lake, "transactions").count() == 0
    releases.refresh_lakehouse(lake, tables)
    assert bag(releases.released_dashboard(lake).collect()) == bag(banking_dashboard(*tables.values()).collect())
    loads = lake.loads().count()
    assert all(r.batch_id is None for r in releases.refresh_lakehouse(lake, tables))
    assert lake.loads().count() == loads == 4


def test_filter_that_keeps_nothing_counts_zero(spark, small_dir):
    t = Tables(spark, small_dir)
    assert [tuple(r) for r in cross_filtered_dashboard(t.transactions, t.merchants, ["none"]).collect()] == [
        ("transaction_count", None, None, 0)]


def test_credit_scores_are_calibrated_and_blind_to_held_out_labels(spark, scratch, mid_dir):
    t = Tables(spark, mid_dir)
    scores = credit.credit_scoring(t.customers, t.accounts, f"{scratch}/a").where("held_out")
    found = scores.join(t.customers, "customer_id").agg(
        F.avg("high_risk_probability"), F.avg((F.col("risk_profile") == "HIGH").cast("int"))).first()
    assert abs(found[0] - found[1]) < 0.05
    changed = t.customers.withColumn("risk_profile", F.when(model.is_test_row("customer_id"), "LOW")
                                     .otherwise(F.col("risk_profile")))
    # a customer lands only without nulls, so a null profile must stay null
    changed = changed.where(F.col("risk_profile").isNotNull()).join(
        t.customers.where(F.col("risk_profile").isNotNull()).select("customer_id"), "customer_id", "left_semi")
    again = credit.credit_scoring(changed, t.accounts, f"{scratch}/b").where("held_out")
    assert bag(scores.collect()) == bag(again.collect())


def test_tuning_chooses_one_setting_by_validation_rows(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    runs = model.tune_fraud_model(t.transactions, t.customers, scratch, trees=(5, 10), depths=(3,)).collect()
    chosen = [r for r in runs if r.chosen]
    assert len(runs) == 2 and len(chosen) == 1 and chosen[0].f1 == max(r.f1 for r in runs)
    assert [r.test_accuracy is not None for r in runs] == [r.chosen for r in runs]
    assert model.load_model(spark, scratch)[1]["numTrees"] == chosen[0].num_trees
