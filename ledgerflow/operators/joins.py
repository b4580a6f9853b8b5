"""Joins between the four tables: the training key offset, the BI dataset, key coverage.

Join strategy is left to Catalyst and adaptive execution: small sides broadcast
by measured size, large ones sort-merge, and a hot join key (one payer may own a
tenth of all transactions) is split by the adaptive skew-join rule rather than
by hand.  Where two joins share a key, both use the same key column so the
shuffle partitioning of the first is reused by the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.masking import mask_last4
from ledgerflow.operators.conform import (conform_customers, conform_merchants, landed_rows,
                                          landed_transactions)
from ledgerflow.operators.dashboards import (LANDED_ACCOUNTS_WHERE, LANDED_CUSTOMERS_WHERE,
                                             LANDED_MERCHANTS_WHERE, LANDED_TX_WHERE)
from ledgerflow.session import materialize


class EmptyInputError(ValueError):
    """Raised when a computation needs rows that are not there."""


def key_offset_frame(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: min(customer_id) of landed customers minus min(user_id) of landed transactions."""
    mins_c = landed_rows(customers).agg(F.min("customer_id").alias("c"))
    mins_t = landed_transactions(tx).agg(F.min("user_id").alias("u"))
    return mins_c.crossJoin(mins_t).select((F.col("c") - F.col("u")).cast("bigint").alias("offset"))


def key_offset(tx: DataFrame, customers: DataFrame) -> int:
    """The offset as a scalar; raises when either side has no landed row."""
    row = key_offset_frame(tx, customers).first()
    if row is None or row["offset"] is None:
        raise EmptyInputError("key offset needs landed transactions and landed customers")
    return int(row["offset"])


def resolve_offset(tx: DataFrame, customers: DataFrame, offset: int | str = "auto") -> int:
    return key_offset(tx, customers) if offset == "auto" else int(offset)


def _customer_key(offset: int):
    # 64-bit arithmetic: the key never overflows whatever the ids hold
    return (F.col("user_id").cast("bigint") + F.lit(offset).cast("bigint")).alias("_ckey")


def offset_key_join(tx: DataFrame, customers: DataFrame, offset: int | str = "auto") -> DataFrame:
    """Landed transactions matched to landed customers on ``user_id + offset = customer_id``."""
    off = resolve_offset(tx, customers, offset)
    t = landed_transactions(tx).select("tx_id", "user_id", "amount", "tx_time", "status", _customer_key(off))
    c = landed_rows(customers).select(F.col("customer_id").cast("bigint").alias("_ckey"),
                                      "customer_id", "age", "credit_limit")
    j = t.join(c, "_ckey", "inner")
    return j.select("tx_id", F.col("user_id").try_cast("int").alias("user_id"),
                    F.col("customer_id").try_cast("int").alias("customer_id"),
                    F.col("amount").cast("double").alias("amount"), "tx_time", "status", "age",
                    F.col("credit_limit").cast("double").alias("credit_limit"))


def customer_exposure(tx: DataFrame, customers: DataFrame, offset: int | str = "auto") -> DataFrame:
    """Per matched customer: transactions, total and flagged amount, and the total against the limit.

    Transactions are summed per payer key before the join (exact decimal sums),
    so a payer holding a large share of all rows is one row in the join.
    ``total_to_limit`` is null for a zero limit.
    """
    off = resolve_offset(tx, customers, offset)
    flagged = F.col("status") == "FLAGGED"
    per_key = (landed_transactions(tx).select(_customer_key(off), "amount", "status")
               .groupBy("_ckey")
               .agg(F.count("*").alias("transaction_count"),
                    F.sum("amount").cast("double").alias("total_amount"),
                    F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0)).cast("double")
                     .alias("flagged_amount")))
    c = landed_rows(customers).select(F.col("customer_id").cast("bigint").alias("_ckey"),
                                      F.col("customer_id").try_cast("int").alias("customer_id"),
                                      F.col("credit_limit").cast("double").alias("credit_limit"))
    return per_key.join(c, "_ckey", "inner").select(
        "customer_id", "transaction_count", "total_amount", "flagged_amount", "credit_limit",
        F.when(F.col("credit_limit") != 0, F.col("total_amount") / F.col("credit_limit")).alias("total_to_limit"))


def account_summary(accounts: DataFrame) -> DataFrame:
    """Landed accounts reduced to one row per customer: count and exact total balance."""
    return (landed_rows(accounts).groupBy(F.col("customer_id").cast("bigint").alias("_ckey"))
            .agg(F.count("*").alias("account_count"), F.sum("balance").cast("double").alias("total_balance")))


def banking_dataset(tx: DataFrame, customers: DataFrame, merchants: DataFrame, accounts: DataFrame,
                    offset: int | str = "auto") -> DataFrame:
    """Each landed transaction with its customer, merchant and account summary.

    Accounts are reduced per customer before the join, so a customer with many
    accounts never multiplies a transaction.  All joins are left joins: the row
    count equals the landed transactions.  A transaction without a landed customer
    has no accounts.

    Customers with their account summary are written first: transactions then meet
    them in a single join over plain scans, which adaptive execution can split when
    one payer holds a large share of all rows.
    """
    off = resolve_offset(tx, customers, offset)
    t = landed_transactions(tx).select(
        "tx_id", F.col("user_id").try_cast("int").alias("user_id"),
        F.col("merchant_id").try_cast("int").alias("merchant_id"),
        F.col("amount").cast("double").alias("amount"), "tx_time", "status",
        F.col("location").alias("city"), _customer_key(off), F.col("merchant_id").alias("_mkey"))
    c = conform_customers(landed_rows(customers)).select(
        F.col("customer_id").cast("bigint").alias("_ckey"), "customer_id", "name", "age", "credit_limit",
        "risk_profile", F.col("created_at").alias("customer_created_at"))
    m = conform_merchants(landed_rows(merchants)).select(
        F.col("merchant_id").cast("bigint").alias("_mkey"), "merchant_name", "category", "risk_level",
        F.col("city").alias("merchant_city"), F.col("created_at").alias("merchant_created_at"))
    profiles = materialize(c.join(account_summary(accounts), "_ckey", "left"), "customer-profiles")
    j = t.join(profiles, "_ckey", "left").join(m, "_mkey", "left")
    return j.select(
        "tx_id", "user_id", "merchant_id", "amount", "tx_time", "status", "city", "customer_id", "name",
        "age", "credit_limit", "risk_profile", "customer_created_at", "merchant_name", "category",
        "risk_level", "merchant_city", "merchant_created_at",
        F.coalesce(F.col("account_count"), F.lit(0)).cast("bigint").alias("account_count"), "total_balance")


RELATIONS = (
    ("transactions.user_id+1000->customers", "transactions", "user_id", 1000, "customers", "customer_id"),
    ("transactions.merchant_id->merchants", "transactions", "merchant_id", 0, "merchants", "merchant_id"),
    ("accounts.customer_id->customers", "accounts", "customer_id", 0, "customers", "customer_id"),
)


def _relation_keys(child: DataFrame, key: str, shift: int, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child keys with their row counts and whether the parent holds them.

    The child side is pre-aggregated to one row per key before the join, so a
    hot key costs one row in the shuffle, not a third of the table.
    """
    ck = (child.select((F.col(key).cast("bigint") + F.lit(shift)).alias("k"))
          .groupBy("k").agg(F.count("*").alias("rows")))
    pk = parent.select(F.col(parent_key).cast("bigint").alias("k")).where(F.col("k").isNotNull()) \
        .distinct().withColumn("matched", F.lit(True))
    return ck.join(pk, "k", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def join_coverage(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Per key relation: child rows, null keys, distinct, matched and orphan keys and orphan rows.

    Returns the summary and a side table of orphan keys per relation.
    """
    summaries, orphans = [], []
    for name, child, key, shift, parent, pkey in RELATIONS:
        keys = _relation_keys(tables[child], key, shift, tables[parent], pkey)
        summaries.append(keys.agg(
            F.lit(name).alias("relation"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count("k").cast("bigint").alias("distinct_keys"),
            F.count_if(F.col("k").isNotNull() & F.col("matched")).cast("bigint").alias("matched_keys"),
            F.count_if(F.col("k").isNotNull() & ~F.col("matched")).cast("bigint").alias("orphan_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & ~F.col("matched"), F.col("rows"))), F.lit(0))
             .cast("bigint").alias("orphan_rows")))
        orphans.append(keys.where(F.col("k").isNotNull() & ~F.col("matched"))
                       .select(F.lit(name).alias("relation"), (F.col("k") - F.lit(shift)).alias("orphan_key"),
                               F.col("rows").alias("child_rows")))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    orphan = orphans[0]
    for o in orphans[1:]:
        orphan = orphan.unionByName(o)
    return summary, orphan


def flagged_review_queue(tx: DataFrame, customers: DataFrame, merchants: DataFrame,
                         offset: int = 1000) -> DataFrame:
    """Flagged landed transactions with masked customer and merchant details for review."""
    t = (landed_transactions(tx).where(F.col("status") == "FLAGGED")
         .select("tx_id", "tx_time", F.col("amount").cast("double").alias("amount"),
                 F.col("location").alias("city"), _customer_key(offset), F.col("merchant_id").alias("_mkey")))
    c = customers.select(F.col("customer_id").cast("bigint").alias("_ckey"),
                         F.col("customer_id").try_cast("int").alias("customer_id"),
                         mask_last4("name").alias("name"), "age",
                         F.col("credit_limit").cast("double").alias("credit_limit"))
    m = merchants.select(F.col("merchant_id").alias("_mkey"), "merchant_name", "category", "risk_level")
    j = t.join(c, "_ckey", "left").join(m, "_mkey", "left")
    ratio = F.when(F.col("credit_limit") != 0, F.col("amount") / F.col("credit_limit"))
    return j.select("tx_id", "tx_time", "amount", "city", "customer_id", "name", "age", "credit_limit",
                    ratio.alias("amount_to_limit"), "merchant_name", "category", "risk_level")


def explanation_prompts(tx: DataFrame, customers: DataFrame, offset: int = 1000) -> DataFrame:
    """An auditor's question per flagged transaction; the language-model call is not made here."""
    t = (tx.where((F.col("status") == "FLAGGED") & F.col("amount").isNotNull())
         .select("tx_id", "amount", _customer_key(offset)))
    c = (customers.where(F.col("credit_limit").isNotNull())
         .select(F.col("customer_id").cast("bigint").alias("_ckey"), "credit_limit"))
    j = t.join(c, "_ckey", "inner")

    def thousands(col):
        return F.round(F.col(col) / F.lit(1000), 0).cast("decimal(20,0)").cast("string")

    prompt = F.concat(F.lit("Explain why a $"), thousands("amount"),
                      F.lit("k transaction for a customer with a $"), thousands("credit_limit"),
                      F.lit("k limit was flagged."))
    return j.select("tx_id", prompt.alias("prompt"))


KEY_OFFSET_SQL = f"""
SELECT CAST((SELECT min(customer_id) FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE})
          - (SELECT min(user_id) FROM bank_transactions WHERE {LANDED_TX_WHERE}) AS BIGINT) AS "offset"
"""

OFFSET_KEY_JOIN_SQL = f"""
WITH c AS (SELECT * FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE}),
t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}),
o AS (SELECT (SELECT min(customer_id) FROM c) - (SELECT min(user_id) FROM t) AS off)
SELECT t.tx_id, CAST(t.user_id AS INTEGER) AS user_id, CAST(c.customer_id AS INTEGER) AS customer_id,
       CAST(t.amount AS DOUBLE) AS amount, t.tx_time, t.status, c.age,
       CAST(c.credit_limit AS DOUBLE) AS credit_limit
FROM t, o, c WHERE c.customer_id = t.user_id + o.off
"""

CUSTOMER_EXPOSURE_SQL = f"""
WITH c AS (SELECT * FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE}),
t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}),
o AS (SELECT (SELECT min(customer_id) FROM c) - (SELECT min(user_id) FROM t) AS off),
k AS (SELECT t.user_id + o.off AS ckey, count(*) AS n, sum(t.amount) AS total,
             coalesce(sum(t.amount) FILTER (WHERE t.status = 'FLAGGED'), 0) AS flagged
      FROM t, o GROUP BY t.user_id + o.off)
SELECT CAST(c.customer_id AS INTEGER) AS customer_id, CAST(k.n AS BIGINT) AS transaction_count,
       CAST(k.total AS DOUBLE) AS total_amount, CAST(k.flagged AS DOUBLE) AS flagged_amount,
       CAST(c.credit_limit AS DOUBLE) AS credit_limit,
       CASE WHEN c.credit_limit <> 0 THEN CAST(k.total AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) END
         AS total_to_limit
FROM k JOIN c ON c.customer_id = k.ckey
"""

BANKING_DATASET_SQL = f"""
WITH c AS (SELECT * FROM bank_customers WHERE {LANDED_CUSTOMERS_WHERE}),
t AS (SELECT * FROM bank_transactions WHERE {LANDED_TX_WHERE}),
m AS (SELECT * FROM bank_merchants WHERE {LANDED_MERCHANTS_WHERE}),
a AS (SELECT customer_id, count(*) AS account_count, CAST(sum(balance) AS DOUBLE) AS total_balance
      FROM bank_accounts WHERE {LANDED_ACCOUNTS_WHERE} GROUP BY customer_id),
o AS (SELECT (SELECT min(customer_id) FROM c) - (SELECT min(user_id) FROM t) AS off)
SELECT t.tx_id, CAST(t.user_id AS INTEGER) AS user_id, CAST(t.merchant_id AS INTEGER) AS merchant_id,
       CAST(t.amount AS DOUBLE) AS amount, t.tx_time, t.status, t.location AS city,
       CAST(c.customer_id AS INTEGER) AS customer_id,
       CASE WHEN length(c.name) >= 4 THEN left(c.name, length(c.name) - 4) || '****' ELSE c.name END AS name,
       c.age, CAST(c.credit_limit AS DOUBLE) AS credit_limit, c.risk_profile, c.created_at AS customer_created_at,
       m.merchant_name, m.category, m.risk_level, m.city AS merchant_city, m.created_at AS merchant_created_at,
       CAST(coalesce(a.account_count, 0) AS BIGINT) AS account_count, a.total_balance
FROM t CROSS JOIN o
LEFT JOIN c ON c.customer_id = t.user_id + o.off
LEFT JOIN a ON a.customer_id = c.customer_id
LEFT JOIN m ON m.merchant_id = t.merchant_id
"""

JOIN_COVERAGE_SQL = """
WITH rel AS (
  SELECT 'transactions.user_id+1000->customers' AS relation, user_id + 1000 AS k FROM bank_transactions
  UNION ALL SELECT 'transactions.merchant_id->merchants', merchant_id FROM bank_transactions
  UNION ALL SELECT 'accounts.customer_id->customers', customer_id FROM bank_accounts),
parent AS (
  SELECT 'transactions.user_id+1000->customers' AS relation, customer_id AS k FROM bank_customers
  UNION ALL SELECT 'transactions.merchant_id->merchants', merchant_id FROM bank_merchants
  UNION ALL SELECT 'accounts.customer_id->customers', customer_id FROM bank_customers),
keys AS (
  SELECT r.relation, r.k, count(*) AS rows,
         bool_or(EXISTS (SELECT 1 FROM parent p WHERE p.relation = r.relation AND p.k = r.k)) AS matched
  FROM rel r GROUP BY r.relation, r.k),
names AS (SELECT * FROM (VALUES ('transactions.user_id+1000->customers'),
                                ('transactions.merchant_id->merchants'),
                                ('accounts.customer_id->customers')) v(relation))
SELECT n.relation,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS child_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(k) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND matched) AS BIGINT) AS matched_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT matched) AS BIGINT) AS orphan_keys,
       CAST(coalesce(sum(rows) FILTER (WHERE k IS NOT NULL AND NOT matched), 0) AS BIGINT) AS orphan_rows
FROM names n LEFT JOIN keys USING (relation) GROUP BY n.relation
"""

JOIN_ORPHANS_SQL = """
WITH rel AS (
  SELECT 'transactions.user_id+1000->customers' AS relation, user_id AS key, user_id + 1000 AS k
  FROM bank_transactions
  UNION ALL SELECT 'transactions.merchant_id->merchants', merchant_id, merchant_id FROM bank_transactions
  UNION ALL SELECT 'accounts.customer_id->customers', customer_id, customer_id FROM bank_accounts),
parent AS (
  SELECT 'transactions.user_id+1000->customers' AS relation, customer_id AS k FROM bank_customers
  UNION ALL SELECT 'transactions.merchant_id->merchants', merchant_id FROM bank_merchants
  UNION ALL SELECT 'accounts.customer_id->customers', customer_id FROM bank_customers)
SELECT relation, CAST(key AS BIGINT) AS orphan_key, CAST(count(*) AS BIGINT) AS child_rows
FROM rel r
WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parent p WHERE p.relation = r.relation AND p.k = r.k)
GROUP BY relation, key
"""

FLAGGED_REVIEW_QUEUE_SQL = f"""
SELECT t.tx_id, t.tx_time, CAST(t.amount AS DOUBLE) AS amount, t.location AS city,
       CAST(c.customer_id AS INTEGER) AS customer_id,
       CASE WHEN length(c.name) >= 4 THEN left(c.name, length(c.name) - 4) || '****' ELSE c.name END AS name,
       c.age, CAST(c.credit_limit AS DOUBLE) AS credit_limit,
       CASE WHEN c.credit_limit <> 0 THEN CAST(t.amount AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) END
         AS amount_to_limit,
       m.merchant_name, m.category, m.risk_level
FROM bank_transactions t
LEFT JOIN bank_customers c ON c.customer_id = t.user_id + 1000
LEFT JOIN bank_merchants m ON m.merchant_id = t.merchant_id
WHERE t.user_id IS NOT NULL AND t.merchant_id IS NOT NULL AND t.amount IS NOT NULL
  AND t.tx_time IS NOT NULL AND t.status = 'FLAGGED'
"""

EXPLANATION_PROMPTS_SQL = """
SELECT t.tx_id,
       'Explain why a $' || CAST(CAST(round(t.amount / 1000, 0) AS DECIMAL(20,0)) AS VARCHAR)
       || 'k transaction for a customer with a $'
       || CAST(CAST(round(c.credit_limit / 1000, 0) AS DECIMAL(20,0)) AS VARCHAR) || 'k limit was flagged.' AS prompt
FROM bank_transactions t JOIN bank_customers c ON c.customer_id = t.user_id + 1000
WHERE t.status = 'FLAGGED' AND t.amount IS NOT NULL AND c.credit_limit IS NOT NULL
"""
