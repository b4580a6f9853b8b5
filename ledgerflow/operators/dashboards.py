"""The fraud and risk dashboard measures.

All are partial/final hash aggregates over landed rows.  The transaction
visuals of one dashboard come from a single grouping-sets aggregate, so the
largest table is scanned once per dashboard, whatever the number of visuals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conform import conform_transactions, landed_rows, landed_transactions

LANDED_TX_WHERE = ("user_id IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL "
                   "AND tx_time IS NOT NULL AND status IS NOT NULL")


def transaction_count(tx: DataFrame) -> DataFrame:
    return landed_transactions(tx).agg(F.count("*").alias("transaction_count"))


def status_breakdown(tx: DataFrame) -> DataFrame:
    return landed_transactions(tx).groupBy("status").agg(F.count("*").alias("transaction_count"))


def flagged_by_city(tx: DataFrame) -> DataFrame:
    return (landed_transactions(tx).where(F.col("status") == "FLAGGED")
            .groupBy(F.col("location").alias("city")).agg(F.count("*").alias("flagged_count")))


def top_k_cities(by_city: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest counts; ties by city in code-point order, null city last.

    Plans as ``TakeOrderedAndProject``: each task keeps its own top ``k``, so
    only ``k`` rows per task reach the final merge.
    """
    return by_city.orderBy(F.desc("flagged_count"), F.asc_nulls_last("city")).limit(k)


def top_flagged_cities(tx: DataFrame, k: int = 5) -> DataFrame:
    return top_k_cities(flagged_by_city(tx), k)


def customers_by_risk(customers: DataFrame) -> DataFrame:
    return landed_rows(customers).groupBy("risk_profile").agg(F.count("*").alias("customer_count"))


def age_credit_points(customers: DataFrame) -> DataFrame:
    return (landed_rows(customers)
            .select("age", F.col("credit_limit").cast("double").alias("credit_limit"), "risk_profile")
            .distinct())


def merchants_by_risk(merchants: DataFrame) -> DataFrame:
    return landed_rows(merchants).groupBy("risk_level").agg(F.count("*").alias("merchant_count"))


def _mean_balance():
    # exact decimal sum, then one division in double
    return (F.sum("balance").cast("double") / F.count("*")).alias("avg_balance")


def avg_balance_by_type(accounts: DataFrame) -> DataFrame:
    return landed_rows(accounts).groupBy("account_type").agg(_mean_balance())


def avg_balance_by_type_currency(accounts: DataFrame) -> DataFrame:
    return (landed_rows(accounts).groupBy("account_type", "currency")
            .agg(F.count("*").alias("account_count"), _mean_balance()))


def preview_rows(tx: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest key, as stored."""
    return tx.orderBy("tx_id").limit(n)


def _visual(name: str, label, value) -> list:
    return [F.lit(name).alias("visual"), label.cast("string").alias("label"),
            value.cast("double").alias("value")]


def transaction_visuals(landed: DataFrame, k: int = 5, weight: Column | None = None) -> DataFrame:
    """Total, status split and top-k flagged cities from one scan and one aggregate.

    A row counts once, or ``weight`` times where rows are totals themselves.

    ``GROUPING SETS ((), (status), (city))`` expands each row three ways before
    the map-side partial aggregate, so the shuffle carries only group rows.  One
    row of weight 0 is added, so that the total is there, as 0, when no row is.
    Returns (visual, label, rank, value) rows; rank is set for the city visual only.
    """
    base = landed.select("status", F.col("location").alias("city"), (F.lit(1) if weight is None else weight).alias("w"))
    nothing = landed.sparkSession.range(1).select(F.lit(None).cast("string").alias("status"),
                                                  F.lit(None).cast("string").alias("city"), F.lit(0).alias("w"))
    agg = base.unionByName(nothing).groupingSets([[], ["status"], ["city"]], "status", "city").agg(
        F.grouping_id().alias("g"), F.sum("w").alias("n"),
        F.sum(F.when(F.col("status") == "FLAGGED", F.col("w")).otherwise(0)).alias("flagged"))
    visual = (F.when(F.col("g") == 3, F.lit("transaction_count"))
               .when(F.col("g") == 1, F.lit("status_breakdown")).otherwise(F.lit("top_flagged_cities")))
    label = F.when(F.col("g") == 1, F.col("status")).when(F.col("g") == 2, F.col("city"))
    value = F.when(F.col("g") == 2, F.col("flagged")).otherwise(F.col("n"))
    shown = (F.col("g") == 3) | ((F.col("g") == 1) & (F.col("n") > 0)) | ((F.col("g") == 2) & (F.col("flagged") > 0))
    rows = agg.where(shown).select("g", "status", visual.alias("visual"), label.alias("label"), value.alias("value"))
    # Cities share one group and every other row is a group of its own, so one plain limit on the rank
    # serves all visuals; with it each task keeps only its own first k cities before they meet.
    by_count = Window.partitionBy("g", "status").orderBy(F.desc("value"), F.asc_nulls_last("label"))
    return (rows.withColumn("_n", F.row_number().over(by_count)).where(F.col("_n") <= k)
            .select("visual", "label", F.when(F.col("g") == 2, F.col("_n")).cast("int").alias("rank"), "value"))


def banking_dashboard(tx: DataFrame, customers: DataFrame, merchants: DataFrame,
                      accounts: DataFrame, k: int = 5) -> DataFrame:
    """Every dashboard measure as (visual, label, value) rows, computed in one job."""
    txv = transaction_visuals(landed_transactions(tx), k).select(
        *_visual_cols(F.col("visual"), F.col("label"), F.col("value")))
    risk = customers_by_risk(customers).select(
        *_visual("customers_by_risk", F.col("risk_profile"), F.col("customer_count")))
    mrisk = merchants_by_risk(merchants).select(
        *_visual("merchants_by_risk", F.col("risk_level"), F.col("merchant_count")))
    bal = avg_balance_by_type(accounts).select(
        *_visual("avg_balance_by_type", F.col("account_type"), F.col("avg_balance")))
    return txv.unionByName(risk).unionByName(mrisk).unionByName(bal)


def _visual_cols(visual, label, value) -> list:
    return [visual.alias("visual"), label.cast("string").alias("label"), value.cast("double").alias("value")]


def dashboard_scatter(customers: DataFrame) -> DataFrame:
    """The scatter rows the dashboard draws beside its measures."""
    return age_credit_points(customers)


def merchant_category_filter(tx: DataFrame, merchants: DataFrame,
                             categories: list[str] | tuple[str, ...] = ("LUXURY_GOODS", "GAMING")) -> DataFrame:
    """Landed, conformed transactions of merchants in ``categories`` (exact match).

    A left-semi join: a transaction appears at most once whatever the merchant
    table holds, and only merchant ids cross the shuffle.
    """
    chosen = merchants.where(F.col("category").isin(list(categories))).select("merchant_id")
    return conform_transactions(landed_transactions(tx).join(chosen, "merchant_id", "left_semi"))


def cross_filtered_dashboard(tx: DataFrame, merchants: DataFrame,
                             categories: list[str] | tuple[str, ...] = ("LUXURY_GOODS", "GAMING"),
                             k: int = 5) -> DataFrame:
    """Transaction visuals recomputed for the chosen merchant categories."""
    chosen = merchants.where(F.col("category").isin(list(categories))).select("merchant_id")
    kept = landed_transactions(tx).join(chosen, "merchant_id", "left_semi")
    return transaction_visuals(kept, k).select(
        "visual", "label", "rank", F.col("value").cast("bigint").alias("value"))


def flagged_by_merchant_category(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant category: transactions, flagged ones, and the flagged share.

    Transactions are counted per merchant before the join, so a hot merchant is one row in it.
    """
    per_merchant = (landed_transactions(tx).groupBy("merchant_id")
                    .agg(F.count("*").alias("n"), F.count_if(F.col("status") == "FLAGGED").alias("flagged")))
    return (per_merchant.join(merchants.select("merchant_id", "category"), "merchant_id", "left")
            .groupBy("category")
            .agg(F.sum("n").alias("transaction_count"), F.sum("flagged").alias("flagged_count"))
            .withColumn("flagged_share", F.col("flagged_count") / F.col("transaction_count")))


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Per wall-clock hour of the transaction: transactions, flagged ones, and the flagged share.

    The hour view of the model's hour feature; at most 24 groups, from one
    partial/final aggregate.
    """
    t = landed_transactions(tx).select(F.hour("tx_time").cast("int").alias("tx_hour"), "status")
    return (t.groupBy("tx_hour")
            .agg(F.count("*").alias("transaction_count"),
                 F.count_if(F.col("status") == "FLAGGED").alias("flagged_count"))
            .withColumn("flagged_share", F.col("flagged_count") / F.col("transaction_count")))


def merchant_risk_mismatch(tx: DataFrame, merchants: DataFrame, level: str = "LOW") -> DataFrame:
    """Merchants labelled ``level`` whose flagged share is above the share over all transactions.

    Transactions are counted per merchant before the join (a hot merchant is
    one row), and the overall share is a one-row aggregate joined by broadcast.
    """
    t = landed_transactions(tx).select("merchant_id", "status")
    flagged = F.col("status") == "FLAGGED"
    per_merchant = t.groupBy("merchant_id").agg(F.count("*").alias("transaction_count"),
                                                 F.count_if(flagged).alias("flagged_count"))
    overall = t.agg(F.try_divide(F.count_if(flagged).cast("double"), F.count("*")).alias("overall_share"))
    m = landed_rows(merchants).where(F.col("risk_level") == level).select(
        "merchant_id", "merchant_name", "category", "risk_level")
    return (per_merchant.join(m, "merchant_id", "inner")
            .withColumn("flagged_share", F.col("flagged_count") / F.col("transaction_count"))
            .crossJoin(F.broadcast(overall))
            .where(F.col("flagged_share") > F.col("overall_share"))
            .select(F.col("merchant_id").try_cast("int").alias("merchant_id"), "merchant_name", "category",
                    "risk_level", "transaction_count", "flagged_count", "flagged_share", "overall_share"))


TRANSACTION_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS transaction_count FROM bank_transactions WHERE {LANDED_TX_WHERE}
"""

STATUS_BREAKDOWN_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS transaction_count
FROM bank_transactions WHERE {LANDED_TX_WHERE} GROUP BY status
"""

FLAGGED_BY_CITY_SQL = f"""
SELECT location AS city, CAST(count(*) AS BIGINT) AS flagged_count
FROM bank_transactions WHERE {LANDED_TX_WHERE} AND status = 'FLAGGED' GROUP BY location
"""

TOP_FLAGGED_CITIES_SQL = f"""
SELECT location AS city, CAST(count(*) AS BIGINT) AS flagged_count
FROM bank_transactions WHERE {LANDED_TX_WHERE} AND status = 'FLAGGED' GROUP BY location
ORDER BY flagged_count DESC, city ASC NULLS LAST LIMIT 5
"""

LANDED_CUSTOMERS_WHERE = ("customer_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND "
                          "credit_limit IS NOT NULL AND risk_profile IS NOT NULL AND created_at IS NOT NULL")
LANDED_MERCHANTS_WHERE = ("merchant_id IS NOT NULL AND merchant_name IS NOT NULL AND category IS NOT NULL AND "
                          "risk_level IS NOT NULL AND city IS NOT NULL AND created_at IS NOT NULL")
LANDED_ACCOUNTS_WHERE = ("account_id IS NOT NULL AND customer_id IS NOT NULL AND account_type IS NOT NULL AND "
                         "balance IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL AND "
                         "opened_at IS NOT NULL")

CUSTOMERS_BY_RISK_SQL = f"""
SELECT risk_profile, CAST(count(*) AS BIGINT) AS customer_count
FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE} GROUP BY risk_profile
"""

AGE_CREDIT_POINTS_SQL = f"""
SELECT DISTINCT age, CAST(credit_limit AS DOUBLE) AS credit_limit, risk_profile
FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE}
"""

MERCHANTS_BY_RISK_SQL = f"""
SELECT risk_level, CAST(count(*) AS BIGINT) AS merchant_count
FROM bank_merchants WHERE {LANDED_MERCHANTS_WHERE} GROUP BY risk_level
"""

AVG_BALANCE_BY_TYPE_SQL = f"""
SELECT account_type, CAST(sum(balance) AS DOUBLE) / count(*) AS avg_balance
FROM bank_accounts WHERE {LANDED_ACCOUNTS_WHERE} GROUP BY account_type
"""

AVG_BALANCE_BY_TYPE_CURRENCY_SQL = f"""
SELECT account_type, currency, CAST(count(*) AS BIGINT) AS account_count,
       CAST(sum(balance) AS DOUBLE) / count(*) AS avg_balance
FROM bank_accounts WHERE {LANDED_ACCOUNTS_WHERE} GROUP BY account_type, currency
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM bank_transactions ORDER BY tx_id LIMIT 3
"""

BANKING_DASHBOARD_SQL = f"""
WITH t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE})
SELECT 'transaction_count' AS visual, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM t
UNION ALL
SELECT 'status_breakdown', status, CAST(count(*) AS DOUBLE) FROM t GROUP BY status
UNION ALL
SELECT * FROM (SELECT 'top_flagged_cities', location, CAST(count(*) AS DOUBLE) AS v FROM t
               WHERE status = 'FLAGGED' GROUP BY location ORDER BY v DESC, location ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT 'customers_by_risk', risk_profile, CAST(count(*) AS DOUBLE) FROM bank_customers
WHERE {LANDED_CUSTOMERS_WHERE} GROUP BY risk_profile
UNION ALL
SELECT 'merchants_by_risk', risk_level, CAST(count(*) AS DOUBLE) FROM bank_merchants
WHERE {LANDED_MERCHANTS_WHERE} GROUP BY risk_level
UNION ALL
SELECT 'avg_balance_by_type', account_type, CAST(sum(balance) AS DOUBLE) / count(*) FROM bank_accounts
WHERE {LANDED_ACCOUNTS_WHERE} GROUP BY account_type
"""

MERCHANT_CATEGORY_FILTER_SQL = f"""
SELECT tx_id, CAST(user_id AS INTEGER) AS user_id, CAST(merchant_id AS INTEGER) AS merchant_id,
       CAST(amount AS DOUBLE) AS amount, tx_time, status, location AS city
FROM bank_transactions
WHERE {LANDED_TX_WHERE}
  AND merchant_id IN (SELECT merchant_id FROM bank_merchants WHERE category IN ('LUXURY_GOODS', 'GAMING'))
"""

CROSS_FILTERED_DASHBOARD_SQL = f"""
WITH t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}
           AND merchant_id IN (SELECT merchant_id FROM bank_merchants
                               WHERE category IN ('LUXURY_GOODS', 'GAMING'))),
c AS (SELECT location AS city, count(*) AS n FROM t WHERE status = 'FLAGGED' GROUP BY location)
SELECT 'transaction_count' AS visual, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS INTEGER) AS rank,
       CAST(count(*) AS BIGINT) AS value FROM t
UNION ALL
SELECT 'status_breakdown', status, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM t GROUP BY status
UNION ALL
SELECT 'top_flagged_cities', city, CAST(rank AS INTEGER), CAST(n AS BIGINT) FROM
  (SELECT city, n, row_number() OVER (ORDER BY n DESC, city ASC NULLS LAST) AS rank FROM c)
WHERE rank <= 5
"""

FLAGGED_BY_MERCHANT_CATEGORY_SQL = f"""
SELECT m.category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE t.status = 'FLAGGED') AS BIGINT) AS flagged_count,
       CAST(count(*) FILTER (WHERE t.status = 'FLAGGED') AS DOUBLE) / count(*) AS flagged_share
FROM (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}) t
LEFT JOIN bank_merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.category
"""

FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(tx_time) AS INTEGER) AS tx_hour, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE status = 'FLAGGED') AS BIGINT) AS flagged_count,
       CAST(count(*) FILTER (WHERE status = 'FLAGGED') AS DOUBLE) / count(*) AS flagged_share
FROM bank_transactions WHERE {LANDED_TX_WHERE}
GROUP BY hour(tx_time)
"""

MERCHANT_RISK_MISMATCH_SQL = f"""
WITH t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}),
o AS (SELECT CAST(count(*) FILTER (WHERE status = 'FLAGGED') AS DOUBLE) / count(*) AS overall_share FROM t),
k AS (SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE status = 'FLAGGED') AS f
      FROM t GROUP BY merchant_id),
m AS (SELECT * FROM bank_merchants WHERE {LANDED_MERCHANTS_WHERE} AND risk_level = 'LOW')
SELECT CAST(m.merchant_id AS INTEGER) AS merchant_id, m.merchant_name, m.category, m.risk_level,
       CAST(k.n AS BIGINT) AS transaction_count, CAST(k.f AS BIGINT) AS flagged_count,
       CAST(k.f AS DOUBLE) / k.n AS flagged_share, o.overall_share
FROM k JOIN m ON m.merchant_id = k.merchant_id, o
WHERE CAST(k.f AS DOUBLE) / k.n > o.overall_share
"""
