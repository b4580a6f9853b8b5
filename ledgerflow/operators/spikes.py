"""Days on which a city's flagged transactions jump above their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conform import landed_transactions
from ledgerflow.operators.dashboards import LANDED_TX_WHERE

WEEK = 7


def fraud_spikes(tx: DataFrame, min_count: int = 10, factor: float = 2) -> DataFrame:
    """Per city and day with flagged transactions: their count, the mean of the 7 days before, and whether it spikes.

    Days without flagged transactions count as 0 in the mean.  There is no mean, and no
    spike, in the first 7 days of the table.  Later days never change an earlier row.
    The window runs over one row per city and day, so its groups stay as small as the
    calendar, however many transactions a city has.
    """
    landed = landed_transactions(tx)
    first = landed.agg(F.to_date(F.min("tx_time")).alias("_first"))
    daily = (landed.where(F.col("status") == "FLAGGED")
             .groupBy(F.col("location").alias("city"), F.to_date("tx_time").alias("day"))
             .agg(F.count("*").alias("flagged_count"))
             .withColumn("_no", F.unix_date("day")))
    week_before = Window.partitionBy("city").orderBy("_no").rangeBetween(-WEEK, -1)
    usual = F.coalesce(F.sum("flagged_count").over(week_before), F.lit(0)) / F.lit(float(WEEK))
    rows = (daily.withColumn("_usual", usual).crossJoin(F.broadcast(first))
            .withColumn("baseline", F.when(F.datediff("day", "_first") >= WEEK, F.col("_usual"))))
    spike = (F.col("flagged_count") >= min_count) & (F.col("flagged_count") > F.lit(float(factor)) * F.col("baseline"))
    return rows.select("city", "day", "flagged_count", "baseline", F.coalesce(spike, F.lit(False)).alias("is_spike"))


FRAUD_SPIKES_SQL = f"""
WITH t AS (SELECT location AS city, CAST(tx_time AS DATE) AS day, status FROM bank_transactions WHERE {LANDED_TX_WHERE}),
d AS (SELECT city, day, count(*) AS n FROM t WHERE status = 'FLAGGED' GROUP BY city, day),
b AS (SELECT d.city, d.day, d.n,
             CASE WHEN d.day - (SELECT min(day) FROM t) >= 7 THEN
               (SELECT coalesce(sum(p.n), 0) FROM d p WHERE p.city IS NOT DISTINCT FROM d.city
                  AND p.day < d.day AND p.day >= d.day - 7) / 7.0::DOUBLE END AS baseline
      FROM d)
SELECT city, day, CAST(n AS BIGINT) AS flagged_count, baseline,
       coalesce(n >= 10 AND n > 2 * baseline, false) AS is_spike
FROM b
"""
