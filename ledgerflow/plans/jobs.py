"""Runnable jobs: each reads the tables in ``tables_dir`` and returns its result DataFrame.

Jobs that write (loads, quarantine, models, stream checkpoints) work in a fresh
folder under the session's ``spark.checkpoint.dir``.  The fraud model is fitted
once per input data and stored under ``<shared>/models``; scorers load it.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audit, codes, conform, dashboards, governance, joins, keys, payers, spikes, synth
from ledgerflow.operators.feed_records import validated_feed
from ledgerflow.operators.key_ranges import key_ranges
from ledgerflow.plans import account_history as versions
from ledgerflow.plans import compaction, credit, explain, ingest, model, releases, sharing, totals, trials
from ledgerflow.schemas import SOURCE_TRANSACTIONS
from ledgerflow.session import run_dir, shared_dir
from ledgerflow.sources import feed as feed_io
from ledgerflow.sources.lake import BATCH_COL, Lake
from ledgerflow.sources import lake as lake_io
from ledgerflow.sources.operational import ParquetStore, extract_above, extract_accounts_above
from ledgerflow.sources.tables import Tables, read_table
from ledgerflow.streaming import jobs as streams


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Conformance and row rules

def conform_transactions(spark, tables_dir):
    return conform.conform_transactions(_t(spark, tables_dir).transactions)


def conform_customers(spark, tables_dir):
    return conform.conform_customers(_t(spark, tables_dir).customers)


def conform_merchants(spark, tables_dir):
    return conform.conform_merchants(_t(spark, tables_dir).merchants)


def conform_accounts(spark, tables_dir):
    return conform.conform_accounts(_t(spark, tables_dir).accounts)


def flagged_transactions(spark, tables_dir):
    return conform.flagged_transactions(_t(spark, tables_dir).transactions)


def amount_rule(spark, tables_dir, limit: float = 10000):
    return conform.amount_rule(_t(spark, tables_dir).transactions, limit)


def fraud_label(spark, tables_dir):
    return conform.fraud_label(_t(spark, tables_dir).transactions)


def transaction_hour(spark, tables_dir):
    return conform.transaction_hour(_t(spark, tables_dir).transactions)


# Masking and governance

def mask_last4(spark, tables_dir):
    from ledgerflow.functions.masking import mask_last4 as mask
    c = _t(spark, tables_dir).customers
    return c.select("customer_id", mask("name").alias("name_masked"))


def show_last4(spark, tables_dir, strict: bool = False):
    from ledgerflow.functions.masking import show_last4 as show
    c = _t(spark, tables_dir).customers
    return c.select("customer_id", show("name", strict).alias("name_shown"))


def tag_based_masking(spark, tables_dir):
    t = _t(spark, tables_dir)
    return governance.tag_based_masking(t.transactions, t.customers)


def role_masked_view(spark, tables_dir, role: str = "analyst"):
    return governance.role_masked_view(_t(spark, tables_dir).customers, role)


# Dashboards

def banking_dashboard(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboards.banking_dashboard(t.transactions, t.customers, t.merchants, t.accounts)


def banking_dashboard_scatter(spark, tables_dir):
    return dashboards.dashboard_scatter(_t(spark, tables_dir).customers)


def transaction_count(spark, tables_dir):
    return dashboards.transaction_count(_t(spark, tables_dir).transactions)


def status_breakdown(spark, tables_dir):
    return dashboards.status_breakdown(_t(spark, tables_dir).transactions)


def flagged_by_city(spark, tables_dir):
    return dashboards.flagged_by_city(_t(spark, tables_dir).transactions)


def top_flagged_cities(spark, tables_dir, k: int = 5):
    return dashboards.top_flagged_cities(_t(spark, tables_dir).transactions, k)


def customers_by_risk(spark, tables_dir):
    return dashboards.customers_by_risk(_t(spark, tables_dir).customers)


def age_credit_points(spark, tables_dir):
    return dashboards.age_credit_points(_t(spark, tables_dir).customers)


def merchants_by_risk(spark, tables_dir):
    return dashboards.merchants_by_risk(_t(spark, tables_dir).merchants)


def avg_balance_by_type(spark, tables_dir):
    return dashboards.avg_balance_by_type(_t(spark, tables_dir).accounts)


def avg_balance_by_type_currency(spark, tables_dir):
    return dashboards.avg_balance_by_type_currency(_t(spark, tables_dir).accounts)


def preview_rows(spark, tables_dir, n: int = 3):
    return dashboards.preview_rows(_t(spark, tables_dir).transactions, n)


def merchant_category_filter(spark, tables_dir, categories=("LUXURY_GOODS", "GAMING")):
    t = _t(spark, tables_dir)
    return dashboards.merchant_category_filter(t.transactions, t.merchants, categories)


def cross_filtered_dashboard(spark, tables_dir, categories=("LUXURY_GOODS", "GAMING")):
    t = _t(spark, tables_dir)
    return dashboards.cross_filtered_dashboard(t.transactions, t.merchants, categories)


def fraud_rate_by_hour(spark, tables_dir):
    return dashboards.fraud_rate_by_hour(_t(spark, tables_dir).transactions)


def merchant_risk_mismatch(spark, tables_dir, level: str = "LOW"):
    t = _t(spark, tables_dir)
    return dashboards.merchant_risk_mismatch(t.transactions, t.merchants, level)


def flagged_by_merchant_category(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboards.flagged_by_merchant_category(t.transactions, t.merchants)


# Joins

def banking_dataset(spark, tables_dir, offset="auto"):
    t = _t(spark, tables_dir)
    return joins.banking_dataset(t.transactions, t.customers, t.merchants, t.accounts, offset)


def join_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    summary, orphans = joins.join_coverage(
        {"transactions": t.transactions, "customers": t.customers, "merchants": t.merchants,
         "accounts": t.accounts})
    return summary


def join_orphans(spark, tables_dir):
    """Each orphan key per key relation, with the number of child rows carrying it."""
    t = _t(spark, tables_dir)
    return joins.join_coverage({"transactions": t.transactions, "customers": t.customers,
                                "merchants": t.merchants, "accounts": t.accounts})[1]


def customer_exposure(spark, tables_dir, offset="auto"):
    t = _t(spark, tables_dir)
    return joins.customer_exposure(t.transactions, t.customers, offset)


def key_offset(spark, tables_dir):
    t = _t(spark, tables_dir)
    off = joins.key_offset(t.transactions, t.customers)  # raises when either side is empty
    return joins.key_offset_frame(t.transactions, t.customers).where(F.col("offset") == F.lit(off))


def offset_key_join(spark, tables_dir, offset="auto"):
    t = _t(spark, tables_dir)
    return joins.offset_key_join(t.transactions, t.customers, offset)


def flagged_review_queue(spark, tables_dir):
    t = _t(spark, tables_dir)
    return joins.flagged_review_queue(t.transactions, t.customers, t.merchants)


def explanation_prompts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return joins.explanation_prompts(t.transactions, t.customers)


# Feed records, keys and audit

def json_records_read(spark, tables_dir):
    return feed_io.json_records_read(_t(spark, tables_dir).feed_lines)


def json_records_write(spark, tables_dir, group_size: int = 1000):
    records = feed_io.customer_json_records(_t(spark, tables_dir).customers)
    feed_io.write_json_record_arrays(records, run_dir(spark, "customer-json") + "/records", group_size)
    return records


def validate_and_quarantine(spark, tables_dir):
    lake = Lake(spark, run_dir(spark, "quarantine"))
    v = ingest.validate_and_quarantine(lake, _t(spark, tables_dir).feed_lines)
    return v.select("line_id", "item", "accepted", "reasons", "user_id", "merchant_id", "amount", "tx_time",
                    "status", "city")


def quarantine_report(spark, tables_dir):
    return ingest.quarantine_report(_t(spark, tables_dir).feed_lines)


def feed_replay_dedup(spark, tables_dir):
    return audit.feed_replay_dedup(_t(spark, tables_dir).feed_lines)


def load_history(spark, tables_dir):
    return audit.load_history(_t(spark, tables_dir).feed_lines)


def as_of_query(spark, tables_dir, as_of: dt.datetime = audit.DEFAULT_AS_OF):
    return audit.as_of_query(_t(spark, tables_dir).feed_lines, as_of)


def status_as_of(spark, tables_dir, as_of: dt.datetime = audit.DEFAULT_AS_OF):
    return audit.status_as_of(_t(spark, tables_dir).feed_lines, as_of)


def load_lineage(spark, tables_dir):
    return audit.load_lineage(_t(spark, tables_dir).feed_lines)


def branch_overlay(spark, tables_dir, branch: str = "freeze_review", as_of=None):
    t = _t(spark, tables_dir)
    return audit.branch_overlay(t.accounts, t.branch_edits, branch, as_of)


def balance_on_branch(spark, tables_dir, branch: str = "freeze_review"):
    t = _t(spark, tables_dir)
    return audit.balance_on_branch(t.accounts, t.branch_edits, branch)


def assign_identity(spark, tables_dir):
    t = _t(spark, tables_dir)
    return keys.assign_identity(t.feed_lines, t.transactions)


def primary_key_check(spark, tables_dir):
    t = _t(spark, tables_dir)
    return keys.primary_key_check(t.feed_lines, t.accounts)


def account_id_collisions(spark, tables_dir):
    return keys.account_id_collisions(_t(spark, tables_dir).feed_lines)


# Sources, sinks and loads

def jdbc_scan(spark, tables_dir):
    """The operational transactions table read whole, source types kept.

    ``tables_dir`` holds the operational snapshot; against a live database the
    same read is ``JdbcStore(spark, url).read("transactions", key="tx_id", num_partitions=n)``.
    """
    return ParquetStore(spark, tables_dir).read("bank_transactions", SOURCE_TRANSACTIONS)


def incremental_extract(spark, tables_dir, lo=None):
    newest = ParquetStore(spark, tables_dir).max_value("bank_transactions", "tx_id")
    rows, _ = extract_above(_t(spark, tables_dir).transactions, "tx_id", lo, newest)
    return rows


def incremental_extract_string_key(spark, tables_dir, cursor=None, overlap_ms: int = 60000, loaded_ids=None):
    rows, _ = extract_accounts_above(_t(spark, tables_dir).accounts, cursor, overlap_ms, loaded_ids)
    return rows


def split_account_read(spark, tables_dir, parts: int = 16):
    """Copy the accounts through even ranges of their text ids and describe each range from its copy."""
    store, copy = ParquetStore(spark, tables_dir), run_dir(spark, "accounts-copy")
    ranges = key_ranges(store.read("bank_accounts"), "account_id", parts)
    store.read_ranges("bank_accounts", "account_id", ranges).write.partitionBy("part_no").parquet(copy)
    return spark.read.parquet(copy).groupBy("part_no").agg(
        F.min("account_id").alias("first_id"), F.max("account_id").alias("last_id"), F.count("*").alias("row_count"))


def share_with_tokens(spark, tables_dir, key: str | None = None):
    """The shared transactions; customers and accounts are written beside them with the same tokens."""
    t, folder = _t(spark, tables_dir), run_dir(spark, "shared")
    sharing.share_tables(t.transactions, t.customers, t.accounts, folder, key)
    return spark.read.parquet(f"{folder}/transactions")


def create_tables(spark, tables_dir):
    return lake_io.create_tables(spark, run_dir(spark, "lake"))


def _sync(spark, tables_dir, table):
    lake = Lake(spark, run_dir(spark, f"sync-{table}"))
    ingest.sync_table(lake, getattr(_t(spark, tables_dir), table), table, cursor=None)
    return lake.scan(table)


def sync_transactions(spark, tables_dir):
    return _sync(spark, tables_dir, "transactions")


def sync_customers(spark, tables_dir):
    return _sync(spark, tables_dir, "customers")


def sync_merchants(spark, tables_dir):
    return _sync(spark, tables_dir, "merchants")


def sync_accounts(spark, tables_dir):
    return _sync(spark, tables_dir, "accounts")


def catch_up_loads(spark, tables_dir, batch_rows: int = 1_000_000):
    lake = Lake(spark, run_dir(spark, "catch-up"))
    results = ingest.catch_up_loads(lake, _t(spark, tables_dir).transactions, batch_rows)
    return ingest.loads_frame(spark, results)


def table_append(spark, tables_dir, batch_rows: int = 1_000_000):
    lake = Lake(spark, run_dir(spark, "append"))
    return ingest.append_in_batches(lake, _t(spark, tables_dir).transactions, batch_rows)


def feed_to_source(spark, tables_dir):
    t = _t(spark, tables_dir)
    store = ParquetStore(spark, run_dir(spark, "operational"))
    store.create("transactions", SOURCE_TRANSACTIONS)
    out = ingest.feed_to_source(t.feed_lines, t.transactions, store, "transactions", "transactions")
    return out.select("tx_id", "line_id", "item", "user_id", "merchant_id", "amount", "tx_time", "status",
                      "location")


def load_master_feeds(spark, tables_dir):
    """New customers, merchants and accounts of the feed, inserted into their operational tables."""
    t = _t(spark, tables_dir)
    out = ingest.load_master_feeds(
        t.feed_lines, {"customers": t.customers, "merchants": t.merchants, "accounts": t.accounts},
        ParquetStore(spark, run_dir(spark, "operational")))
    return out.select("feed", "line_id", "item", "customer_id", "name", "age", "credit_limit", "risk_profile",
                      "merchant_id", "merchant_name", "category", "risk_level", "city", "created_at", "account_id",
                      "account_type", "balance", "currency", "status", "opened_at")


def refresh_lakehouse(spark, tables_dir):
    """A first load of all four tables, released together; one row of counts per table."""
    t = _t(spark, tables_dir)
    results = releases.refresh_lakehouse(
        Lake(spark, run_dir(spark, "lakehouse")),
        {"transactions": t.transactions, "customers": t.customers, "merchants": t.merchants, "accounts": t.accounts})
    return spark.createDataFrame(
        [(r.table, r.rows_read, r.rows_written, r.rows_rejected, None if r.cursor_hi is None else str(r.cursor_hi))
         for r in results],
        "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint, cursor_hi string")


def compact_landed_transactions(spark, tables_dir, target_mb: int = 128):
    lake = Lake(spark, run_dir(spark, "hourly-loads"))
    compaction.land_by_hour(lake, _t(spark, tables_dir).feed_lines, "landed_transactions")
    return compaction.compact_landed(lake, "landed_transactions", target_mb)


def dashboard_totals(spark, tables_dir):
    """The dashboard's stored totals after all landed loads, per landing day, category, status and city."""
    t, lake = _t(spark, tables_dir), Lake(spark, run_dir(spark, "totals"))
    totals.add_loads(lake, t.feed_lines, t.merchants)
    return (totals.current_totals(lake).groupBy("landing_date", "category", "status", "city")
            .agg(F.sum("transaction_count").alias("transaction_count")))


def publish_branch(spark, tables_dir, branch: str = "freeze_review"):
    t = _t(spark, tables_dir)
    return releases.publish_branch(Lake(spark, run_dir(spark, "published")), t.accounts, t.branch_edits, branch)


def nonstandard_codes(spark, tables_dir):
    return codes.nonstandard_codes({name: read_table(spark, tables_dir, name) for name in codes.STANDARD_VALUES})


def fraud_spikes(spark, tables_dir, min_count: int = 10, factor: float = 2):
    return spikes.fraud_spikes(_t(spark, tables_dir).transactions, min_count, factor)


# Fraud and credit models

def credit_scoring(spark, tables_dir):
    t = _t(spark, tables_dir)
    return credit.credit_scoring(t.customers, t.accounts, run_dir(spark, "credit-model"))


def tune_fraud_model(spark, tables_dir):
    t = _t(spark, tables_dir)
    return model.tune_fraud_model(t.transactions, t.customers, run_dir(spark, "tuned-model"))


def _model_path(spark, tables_dir) -> str:
    fp = model.fingerprint(spark, [f"{tables_dir}/bank_transactions.parquet",
                                   f"{tables_dir}/bank_customers.parquet"])
    return f"{shared_dir(spark)}/models/fraud-{fp}"


def _model(spark, tables_dir):
    t = _t(spark, tables_dir)
    return model.fraud_model(spark, t.transactions, t.customers, _model_path(spark, tables_dir))


def training_features(spark, tables_dir):
    t = _t(spark, tables_dir)
    return model.training_features(t.transactions, t.customers)


def train_test_split(spark, tables_dir):
    return model.train_test_split(_t(spark, tables_dir).transactions)


def _test_rows(spark, tables_dir, offset):
    t = _t(spark, tables_dir)
    return model.training_features(t.transactions, t.customers, offset).where(model.is_test_row())


def train_forest(spark, tables_dir):
    fitted, info = _model(spark, tables_dir)
    scored = model.score(fitted, _test_rows(spark, tables_dir, info["offset"]))
    return scored.select("tx_id", "is_fraud", "prediction", "fraud_probability")


def train_fraud_model(spark, tables_dir):
    """Fit, save the model with its offset, and write and return the test-split report."""
    t = _t(spark, tables_dir)
    path = _model_path(spark, tables_dir)
    fitted, info, feats = model.train_fraud_model(t.transactions, t.customers)
    model.save_model(fitted, path, info)
    scored = model.score(fitted, feats.where("is_test"))
    report = model.classification_report(scored.where(F.col("prediction").isNotNull()), "is_fraud", "prediction")
    report.write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def classification_report(spark, tables_dir):
    return model.classification_report(model.rule_pairs(_t(spark, tables_dir).transactions))


def model_roundtrip(spark, tables_dir):
    """Predictions of a freshly fitted model beside those of its saved and loaded copy."""
    t = _t(spark, tables_dir)
    fitted, info, feats = model.train_fraud_model(t.transactions, t.customers)
    path = run_dir(spark, "model-copy")
    model.save_model(fitted, path, info)
    loaded, _ = model.load_model(spark, path)
    rows = feats.where("is_test")
    before = model.score(fitted, rows).select("tx_id", F.col("prediction").alias("prediction_before"),
                                              F.col("fraud_probability").alias("probability_before"))
    after = model.score(loaded, rows).select("tx_id", F.col("prediction").alias("prediction_after"),
                                             F.col("fraud_probability").alias("probability_after"))
    return before.join(after, "tx_id").select("tx_id", "prediction_before", "prediction_after",
                                              "probability_before", "probability_after")


def score_transactions(spark, tables_dir):
    fitted, info = _model(spark, tables_dir)
    t = _t(spark, tables_dir)
    feats = model.training_features(t.transactions, t.customers, info["offset"])
    return model.score(fitted, feats).select("tx_id", "prediction", "fraud_probability")


def score_drift(spark, tables_dir):
    fitted, info = _model(spark, tables_dir)
    t = _t(spark, tables_dir)
    return model.score_drift(fitted, t.transactions, t.customers, info["offset"])


def explain_scores(spark, tables_dir, baseline: dict[str, float] | None = None):
    """What each feature added to the score of every transaction that the model calls fraud."""
    fitted, info = _model(spark, tables_dir)
    t = _t(spark, tables_dir)
    return explain.explain_scores(fitted, model.training_features(t.transactions, t.customers, info["offset"]), baseline)


def test_model_on_branch(spark, tables_dir, branch: str = "dev_test"):
    """The fraud model's decisions on a branch of the transactions, compared with production per city."""
    fitted, info = _model(spark, tables_dir)
    t, root = _t(spark, tables_dir), run_dir(spark, "model-trial")
    trials.decide_on_branch(fitted, t.transactions, t.customers, info["offset"], root, branch)
    return trials.compare_flagged(t.transactions, root, branch)


def score_decision(spark, tables_dir):
    return model.score_decision(_t(spark, tables_dir).transactions)


def score_requests_batch(spark, tables_dir):
    fitted, _ = _model(spark, tables_dir)
    return model.score_requests(fitted, _t(spark, tables_dir).score_requests)


# Histories

def payer_history(spark, tables_dir):
    return payers.payer_history(_t(spark, tables_dir).transactions)


def account_history(spark, tables_dir):
    """Every version of each account: the accounts table first, then all edits, whatever their branch."""
    t, lake = _t(spark, tables_dir), Lake(spark, run_dir(spark, "account-history"))
    versions.start_history(lake, t.accounts)
    versions.add_changes(lake, t.branch_edits)
    return versions.account_periods(lake)


# Streaming

def _table_stream(tables_dir: str, name: str) -> str:
    """The path of a table for a file stream, as a pattern: it then may be one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_sync(spark, tables_dir):
    work = run_dir(spark, "stream-sync")
    streams.stream_sync(spark, _table_stream(tables_dir, "feed_lines"), f"{work}/lake", f"{work}/checkpoint")
    lake = Lake(spark, f"{work}/lake")
    return lake.scan("feed_transactions").select(
        "line_id", "item", "batch_id", "received_at", "user_id", "merchant_id", "amount", "tx_time", "status", "city")


MASTER_COLUMNS = ["feed", "line_id", "item", "name", "age", "credit_limit", "risk_profile", "merchant_name", "category",
                  "risk_level", "city", "created_at", "account_id", "customer_id", "account_type", "balance", "currency",
                  "status", "opened_at"]


def stream_master_feeds(spark, tables_dir):
    """Customer, merchant and account records as their streams land them; other feeds' columns are null."""
    work = run_dir(spark, "stream-masters")
    streams.stream_master_feeds(spark, _table_stream(tables_dir, "feed_lines"), f"{work}/lake", f"{work}/checkpoint")
    lake = Lake(spark, f"{work}/lake")
    landed = [lake.scan(f"feed_{feed}").withColumn("feed", F.lit(feed)) for feed in streams.MASTER_FEEDS]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed).select(MASTER_COLUMNS)


def score_late_customers(spark, tables_dir, offset: int = 1000):
    """Transactions scored by two joined streams, each as soon as its customer is there too."""
    fitted, _ = _model(spark, tables_dir)
    t, work = _t(spark, tables_dir), run_dir(spark, "late-scores")
    streams.stream_late_scores(spark, _table_stream(tables_dir, "bank_transactions"), _table_stream(tables_dir, "bank_customers"),
                               t.transactions.schema, t.customers.schema, fitted, offset, f"{work}/scores", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/scores")


def stream_quarantine_report(spark, tables_dir):
    work = run_dir(spark, "stream-quarantine")
    streams.stream_quarantine_report(spark, _table_stream(tables_dir, "feed_lines"), f"{work}/counts", f"{work}/checkpoint")
    return streams.quarantine_counts(spark, f"{work}/counts")


def stream_dashboard(spark, tables_dir):
    work = run_dir(spark, "stream-dashboard")
    schema = read_table(spark, tables_dir, "bank_transactions").schema
    streams.stream_dashboard(spark, _table_stream(tables_dir, "bank_transactions"), f"{work}/counts", f"{work}/checkpoint", schema)
    return spark.read.parquet(f"{work}/counts")


def stream_scoring(spark, tables_dir):
    fitted, info = _model(spark, tables_dir)
    work = run_dir(spark, "stream-scoring")
    schema = read_table(spark, tables_dir, "bank_transactions").schema
    streams.stream_scoring(spark, _table_stream(tables_dir, "bank_transactions"), _t(spark, tables_dir).customers, fitted, info["offset"],
                           f"{work}/scores", f"{work}/checkpoint", schema)
    return spark.read.parquet(f"{work}/scores")


def stream_fanout(spark, tables_dir):
    work = run_dir(spark, "stream-fanout")
    store = ParquetStore(spark, f"{work}/operational")
    store.create("transactions", SOURCE_TRANSACTIONS)
    base = keys.current_max(_t(spark, tables_dir).transactions, "tx_id")
    streams.stream_fanout(spark, _table_stream(tables_dir, "feed_lines"), f"{work}/lake", store, "transactions", base,
                          f"{work}/checkpoint")
    return Lake(spark, f"{work}/lake").scan("fanout_transactions").select(
        "tx_id", "line_id", "item", "user_id", "merchant_id", "amount", "tx_time", "status", "city")


# Synthesis: sized and started from the given tables, so the work grows with them

def _size_and_start(df: DataFrame, time_col: str):
    row = df.agg(F.count("*").alias("n"), F.min(time_col).alias("t")).first()
    return int(row["n"]), row["t"] or dt.datetime(2026, 1, 1)


def synth_transactions(spark, tables_dir, seed: int = 42):
    n, start = _size_and_start(_t(spark, tables_dir).transactions, "tx_time")
    return synth.synth_transactions(spark, n, seed, start)


def synth_customers(spark, tables_dir, seed: int = 42):
    n, start = _size_and_start(_t(spark, tables_dir).customers, "created_at")
    return synth.synth_customers(spark, n, seed, start)


def synth_merchants(spark, tables_dir, seed: int = 42):
    n, start = _size_and_start(_t(spark, tables_dir).merchants, "created_at")
    return synth.synth_merchants(spark, n, seed, start)


def synth_accounts(spark, tables_dir, seed: int = 42):
    n, start = _size_and_start(_t(spark, tables_dir).accounts, "opened_at")
    return synth.synth_accounts(spark, n, seed, start)
