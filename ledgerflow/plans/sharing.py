"""Banking tables for outside analysts: people's ids become tokens, names stay inside."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tokens import token


def share_tables(transactions: DataFrame, customers: DataFrame, accounts: DataFrame, folder: str,
                 key: str | None = None, offset: int = 1000) -> None:
    """Write ``transactions``, ``customers`` and ``accounts`` under ``folder`` with the same token for the same person.

    A person's id is ``customer_id``, or ``user_id`` plus ``offset``.  Whoever holds ``key`` can
    turn tokens back with ``functions.tokens.id_of``; without a key one is drawn and
    forgotten, and nobody can.  The key is not written.
    """
    key = key or secrets.token_hex(32)
    person = F.col("customer_id").cast("bigint")
    people = customers.select(person.alias("_person"), "age", "credit_limit", "risk_profile", "created_at")
    paid = transactions.withColumn("_person", F.col("user_id").cast("bigint") + offset)
    wide = paid.join(people.drop("created_at"), "_person", "left")
    shared = {
        "transactions": wide.select("tx_id", token(F.col("_person"), key).alias("person_token"), "merchant_id", "amount", "tx_time",
                                    "status", F.col("location").alias("city"), "age", "credit_limit", "risk_profile"),
        "customers": people.select(token(F.col("_person"), key).alias("person_token"), "age", "credit_limit", "risk_profile", "created_at"),
        "accounts": accounts.select("account_id", token(person, key).alias("person_token"), "account_type", "balance", "currency",
                                    "status", "opened_at"),
    }
    for name, rows in shared.items():
        rows.write.parquet(f"{folder}/{name}")
