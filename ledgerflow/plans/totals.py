"""Dashboard totals kept load by load, so that the dashboard and its filters open no transaction files.

Every load adds its own counts per landing day, merchant category, status and city.
Loading a batch again stores new counts for it, and only the newest counts of a batch are
added up.  The counts are a table of the lake like any other: they appear once their
load row is written, and their files can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.dashboards import transaction_visuals
from ledgerflow.operators.feed_records import feed_records, validate_records
from ledgerflow.session import materialize
from ledgerflow.sources.lake import BATCH_COL, Lake

TOTALS = "dashboard_totals"
GROUP = ["landing_date", "category", "status", "city"]


def load_totals(feed_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Accepted transaction records of each feed batch (``load``), counted per group.

    Records are counted per merchant before the merchants are joined.  Every batch also
    has a row that counts nothing, so that a batch without records replaces its old counts.
    """
    checked = validate_records(feed_records(feed_lines, "transactions"), "transactions").select(
        F.col("batch_id").alias("load"), F.to_date("received_at").alias("landing_date"),
        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("merchant_id", "status", "city")],
        F.col("accepted").cast("int").alias("n"))
    per_merchant = checked.groupBy("load", "landing_date", "merchant_id", "status", "city").agg(F.sum("n").alias("n"))
    return (per_merchant.join(merchants.select("merchant_id", "category"), "merchant_id", "left")
            .groupBy("load", *GROUP).agg(F.sum("n").alias("transaction_count")))


def add_loads(lake: Lake, feed_lines: DataFrame, merchants: DataFrame) -> int:
    """Store the totals of the batches in ``feed_lines``, new ones and repeated ones alike; return their number."""
    number = lake.next_batch_id(TOTALS)
    counted = materialize(load_totals(feed_lines, merchants), "load-totals")
    size = counted.agg(F.count_distinct("load").alias("loads"), F.sum("transaction_count").alias("rows")).first()
    if size["loads"]:
        lake.write_batch(counted, TOTALS, number)
        lake.record_load("feed_lines", TOTALS, number, None, None, size["rows"], size["rows"], 0)
    return size["loads"]


def current_totals(lake: Lake, categories: list[str] | None = None) -> DataFrame:
    """The newest totals of every load, of merchants in ``categories`` if given."""
    stored = lake.scan(TOTALS, with_batch=True)
    newest = stored.groupBy("load").agg(F.max(BATCH_COL).alias(BATCH_COL))
    totals = stored.join(newest, ["load", BATCH_COL]).where(F.col("transaction_count") > 0).drop(BATCH_COL)
    return totals if categories is None else totals.where(F.col("category").isin(categories))


def dashboard(lake: Lake, categories: list[str] | None = None, k: int = 5) -> DataFrame:
    """Transaction count, status split and top flagged cities (visual, label, rank, value), from the totals alone."""
    return transaction_visuals(current_totals(lake, categories).withColumnRenamed("city", "location"), k, F.col("transaction_count"))


DASHBOARD_TOTALS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM feed_lines WHERE feed = 'transactions'),
j AS (SELECT received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS v FROM l),
r AS (
  SELECT received_at, v AS rec FROM j WHERE json_type(v) = 'OBJECT'
  UNION ALL
  SELECT received_at, unnest(CAST(v AS JSON[])) AS rec FROM j
  WHERE json_type(v) = 'ARRAY' AND len(list_filter(CAST(v AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) = 0),
f AS (
  SELECT CAST(received_at AS DATE) AS landing_date,
         json_type(rec, '$.user_id') AS user_kind, TRY_CAST(rec ->> '$.user_id' AS INTEGER) AS user_id,
         json_type(rec, '$.merchant_id') AS merchant_kind, TRY_CAST(rec ->> '$.merchant_id' AS INTEGER) AS merchant_id,
         json_type(rec, '$.amount') AS amount_kind, rec ->> '$.amount' AS amount,
         json_type(rec, '$.tx_time') AS time_kind, rec ->> '$.tx_time' AS tx_time,
         rec ->> '$.status' AS status, rec ->> '$.location' AS city
  FROM r)
SELECT landing_date, m.category, f.status, f.city, count(*) AS transaction_count
FROM f LEFT JOIN bank_merchants m ON m.merchant_id = f.merchant_id
WHERE user_kind IN ('BIGINT', 'UBIGINT') AND user_id IS NOT NULL
  AND merchant_kind IN ('BIGINT', 'UBIGINT') AND f.merchant_id IS NOT NULL
  AND (amount_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR amount_kind = 'VARCHAR' AND regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?'))
  AND time_kind = 'VARCHAR' AND regexp_full_match(tx_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(tx_time AS TIMESTAMP) IS NOT NULL
  AND length(f.status) <= 20 AND coalesce(length(f.city), 0) <= 50
GROUP BY ALL
"""
