"""Conformance of operational rows to the analytical types, and landing filters.

Each conform is a single projection, so it fuses into the scan's whole-stage
codegen with no shuffle.  Casts that could overflow use ``try_cast`` so one odd
value never fails a whole load; validation decides what to do with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.masking import mask_last4

TRANSACTION_REQUIRED = ("user_id", "merchant_id", "amount", "tx_time", "status")


def _int(name: str) -> Column:
    return F.col(name).try_cast("int").alias(name)


def conform_transactions(tx: DataFrame) -> DataFrame:
    """Operational transactions to the analytical layout; ``location`` becomes ``city``."""
    return tx.select(
        F.col("tx_id").cast("bigint").alias("tx_id"), _int("user_id"), _int("merchant_id"),
        F.col("amount").cast("double").alias("amount"),
        F.col("tx_time").cast("timestamp_ntz").alias("tx_time"),
        F.col("status"), F.col("location").alias("city"))


def conform_customers(customers: DataFrame) -> DataFrame:
    """Customers with the ingest mask on ``name`` and analytical types."""
    return customers.select(
        _int("customer_id"), mask_last4("name").alias("name"), _int("age"),
        F.col("credit_limit").cast("double").alias("credit_limit"),
        F.col("risk_profile"), F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def conform_merchants(merchants: DataFrame) -> DataFrame:
    """Merchants with typed key and time; text kept exactly."""
    return merchants.select(
        _int("merchant_id"), "merchant_name", "category", "risk_level", "city",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def conform_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with int customer id and double balance; text kept exactly."""
    return accounts.select(
        "account_id", _int("customer_id"), "account_type",
        F.col("balance").cast("double").alias("balance"), "currency", "status",
        F.col("opened_at").cast("timestamp_ntz").alias("opened_at"))


def landed_transactions(tx: DataFrame) -> DataFrame:
    """Operational transactions a load accepts: every required column present.

    ``location`` may be null.  The predicate is pushed into the Parquet scan.
    """
    cond = F.lit(True)
    for c in TRANSACTION_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return tx.where(cond)


def landed_rows(df: DataFrame) -> DataFrame:
    """Rows with no null column (how customers, merchants and accounts land)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flagged_transactions(tx: DataFrame) -> DataFrame:
    """Conformed transactions whose status is exactly ``FLAGGED`` (case and blanks matter)."""
    return conform_transactions(tx.where(F.col("status") == "FLAGGED"))


def amount_rule(tx: DataFrame, limit: float = 10000) -> DataFrame:
    """``status_out`` is ``FLAGGED`` when amount is strictly above ``limit``; else the status."""
    return tx.select(
        "tx_id", "amount",
        F.when(F.col("amount") > F.lit(limit).cast("decimal(12,2)"), F.lit("FLAGGED"))
         .otherwise(F.col("status")).alias("status_out"))


def fraud_label_col(status: Column | str = "status") -> Column:
    """1 for status exactly ``FLAGGED``, else 0 (null included)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "FLAGGED", F.lit(1)).otherwise(F.lit(0)).cast("int")


def fraud_label(tx: DataFrame) -> DataFrame:
    return tx.select("tx_id", fraud_label_col().alias("is_fraud"))


def transaction_hour(tx: DataFrame) -> DataFrame:
    """Wall-clock hour of ``tx_time`` as stored, 0 to 23; null stays null."""
    return tx.select("tx_id", F.hour(F.col("tx_time").cast("timestamp_ntz")).cast("int").alias("tx_hour"))


CONFORM_TRANSACTIONS_SQL = """
SELECT tx_id, TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(merchant_id AS INTEGER) AS merchant_id,
       CAST(amount AS DOUBLE) AS amount, tx_time, status, location AS city
FROM bank_transactions
"""

CONFORM_CUSTOMERS_SQL = """
SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id,
       CASE WHEN length(name) >= 4 THEN left(name, length(name) - 4) || '****' ELSE name END AS name,
       age, CAST(credit_limit AS DOUBLE) AS credit_limit, risk_profile, created_at
FROM bank_customers
"""

CONFORM_MERCHANTS_SQL = """
SELECT TRY_CAST(merchant_id AS INTEGER) AS merchant_id, merchant_name, category, risk_level, city, created_at
FROM bank_merchants
"""

CONFORM_ACCOUNTS_SQL = """
SELECT account_id, TRY_CAST(customer_id AS INTEGER) AS customer_id, account_type,
       CAST(balance AS DOUBLE) AS balance, currency, status, opened_at
FROM bank_accounts
"""

FLAGGED_TRANSACTIONS_SQL = """
SELECT tx_id, TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(merchant_id AS INTEGER) AS merchant_id,
       CAST(amount AS DOUBLE) AS amount, tx_time, status, location AS city
FROM bank_transactions WHERE status = 'FLAGGED'
"""

AMOUNT_RULE_SQL = """
SELECT tx_id, amount, CASE WHEN amount > 10000 THEN 'FLAGGED' ELSE status END AS status_out
FROM bank_transactions
"""

FRAUD_LABEL_SQL = """
SELECT tx_id, CAST(CASE WHEN status = 'FLAGGED' THEN 1 ELSE 0 END AS INTEGER) AS is_fraud
FROM bank_transactions
"""

TRANSACTION_HOUR_SQL = """
SELECT tx_id, CAST(hour(tx_time) AS INTEGER) AS tx_hour FROM bank_transactions
"""
