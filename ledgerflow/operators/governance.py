"""Tag-driven masking and per-role views.

Tags live in ``StructField.metadata`` (``{"pii": true}``), so the masking step
reads the schema instead of naming columns in code.  These views produce
masked data; they are not access control over the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.masking import mask_last4, show_last4

PII_TAG = "pii"


def tag_pii(df: DataFrame, columns: set[str] | list[str]) -> DataFrame:
    """Mark ``columns`` as personal data in the schema metadata."""
    out = df
    for c in columns:
        if c in df.columns:
            meta = dict(df.schema[c].metadata)
            meta[PII_TAG] = True
            out = out.withMetadata(c, meta)
    return out


def tagged_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get(PII_TAG)]


def mask_tagged(df: DataFrame) -> DataFrame:
    """Mask every PII-tagged column: text by the ingest mask, anything else to a typed null."""
    cols = []
    for f in df.schema.fields:
        if f.metadata.get(PII_TAG):
            if isinstance(f.dataType, T.StringType):
                cols.append(mask_last4(F.col(f.name)).alias(f.name, metadata=f.metadata))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def tag_based_masking(tx: DataFrame, customers: DataFrame, offset: int = 1000) -> DataFrame:
    """Transactions with their customers, every tagged column masked wherever it sits."""
    t = tag_pii(tx, {"user_id"}).select("tx_id", "user_id", "amount",
                                        (F.col("user_id").cast("bigint") + F.lit(offset)).alias("_ckey"))
    c = tag_pii(customers, {"name"}).select(F.col("customer_id").alias("_ckey"), "customer_id", "name", "age")
    joined = t.join(c, "_ckey", "left").select("tx_id", "user_id", "amount", "customer_id", "name", "age")
    return mask_tagged(joined)


ROLES_WITH_STORED_VALUES = {"admin"}


def stored_customers(customers: DataFrame) -> DataFrame:
    """Customers as stored: the ingest mask already applied to ``name``."""
    return customers.withColumn("name", mask_last4("name"))


def role_masked_view(customers: DataFrame, role: str = "analyst") -> DataFrame:
    """Customers as ``role`` may read them; unknown roles get the analyst view."""
    stored = stored_customers(customers).select(
        "customer_id", "name", "age", "credit_limit", "risk_profile", "created_at")
    if role in ROLES_WITH_STORED_VALUES:
        return stored
    return stored.withColumn("name", show_last4("name"))


TAG_BASED_MASKING_SQL = """
SELECT t.tx_id, CAST(NULL AS BIGINT) AS user_id, t.amount, c.customer_id,
       CASE WHEN length(c.name) >= 4 THEN left(c.name, length(c.name) - 4) || '****' ELSE c.name END AS name,
       c.age
FROM bank_transactions t LEFT JOIN bank_customers c ON c.customer_id = t.user_id + 1000
"""

ROLE_MASKED_VIEW_SQL = """
WITH s AS (
  SELECT customer_id,
         CASE WHEN length(name) >= 4 THEN left(name, length(name) - 4) || '****' ELSE name END AS name,
         age, credit_limit, risk_profile, created_at
  FROM bank_customers)
SELECT customer_id,
       CASE WHEN length(name) >= 4 THEN repeat('x', length(name) - 4) || right(name, 4) ELSE name END AS name,
       age, credit_limit, risk_profile, created_at
FROM s
"""

MASK_LAST4_SQL = """
SELECT customer_id,
       CASE WHEN length(name) >= 4 THEN left(name, length(name) - 4) || '****' ELSE name END AS name_masked
FROM bank_customers
"""

SHOW_LAST4_SQL = """
SELECT customer_id,
       CASE WHEN length(name) >= 4 THEN repeat('x', length(name) - 4) || right(name, 4) ELSE name END AS name_shown
FROM bank_customers
"""
