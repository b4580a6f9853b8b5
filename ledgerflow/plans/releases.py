"""Changes that readers see all at once: a refresh of all four tables, and a branch made main."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.audit import ACCOUNT_COLUMNS, BRANCH_OVERLAY_SQL, branch_overlay
from ledgerflow.operators.dashboards import banking_dashboard
from ledgerflow.plans.ingest import LoadResult, sync_table
from ledgerflow.session import materialize, path_exists
from ledgerflow.sources.lake import BATCH_COL, Lake

MAIN_ACCOUNTS = "accounts_main"


def released_batches(lake: Lake) -> dict[str, int]:
    """The newest batch of each table that readers may see; empty before the first release."""
    path = f"{lake.root}/_releases"
    if not path_exists(lake.spark, path):
        return {}
    row = lake.spark.read.parquet(path).orderBy(F.desc("release")).first()
    return {} if row is None else dict(row["batches"])


def read_released(lake: Lake, table: str) -> DataFrame:
    """Rows of ``table`` as of the last release."""
    return lake.read_loads(table, released_batches(lake).get(table, 0)).drop(BATCH_COL)


def refresh_lakehouse(lake: Lake, sources: dict[str, DataFrame]) -> list[LoadResult]:
    """Load what is new in every table, then release all loads together.

    The release is one row that names a batch for each table.  It is written after the
    last load, so a failed load leaves readers with the state before.  The next run goes
    on from the recorded cursors.  Without new rows nothing is stored.
    """
    results = [sync_table(lake, rows, table) for table, rows in sources.items()]
    before = released_batches(lake)
    now = {table: int(load["batch_id"]) for table in sources if (load := lake.last_load(table)) is not None}
    if now != before:
        number = lake.spark.range(1).select(F.lit(sum(now.values())).cast("bigint").alias("release"),
                                            F.create_map(*[F.lit(x) for kv in now.items() for x in kv]).alias("batches"))
        number.coalesce(1).write.mode("append").parquet(f"{lake.root}/_releases")
    return results


def released_dashboard(lake: Lake) -> DataFrame:
    """The dashboard's measures over released loads only."""
    accounts = read_released(lake, "accounts").withColumn("balance", F.col("balance").cast("decimal(15,2)"))
    return banking_dashboard(read_released(lake, "transactions").withColumnRenamed("city", "location"),
                             read_released(lake, "customers"), read_released(lake, "merchants"), accounts)


def main_accounts(lake: Lake, first: DataFrame, version: int | None = None) -> DataFrame:
    """The main accounts table at ``version`` (the newest by default); version 0 is ``first``."""
    load = lake.last_load(MAIN_ACCOUNTS)
    version = version if version is not None else 0 if load is None else int(load["batch_id"])
    if version == 0:
        return first.select(*ACCOUNT_COLUMNS)
    return lake.scan_all_batches(MAIN_ACCOUNTS).where(F.col(BATCH_COL) == version).drop(BATCH_COL)


def publish_branch(lake: Lake, accounts: DataFrame, edits: DataFrame, branch: str = "freeze_review") -> DataFrame:
    """Make ``branch`` the new main accounts table and return the accounts that this changes.

    The new table is one version, seen once its load row exists; older versions stay
    readable.  A branch without net effect writes no version.
    """
    old = main_accounts(lake, accounts)
    new = materialize(branch_overlay(old, edits, branch), "published")
    row = F.struct(*[c for c in ACCOUNT_COLUMNS if c != "account_id"])
    both = (old.select("account_id", row.alias("old")).join(new.select("account_id", row.alias("new")),
                                                            "account_id", "full_outer"))
    change = (F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE")
              .otherwise("UPDATE"))
    changes = materialize(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "account_id", change.alias("change"), F.col("old.balance").alias("old_balance"),
        F.col("new.balance").alias("new_balance"), F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status")), "account-changes")
    if not changes.isEmpty():
        version = lake.next_batch_id(MAIN_ACCOUNTS)
        lake.write_batch(new, MAIN_ACCOUNTS, version)
        n = new.count()
        lake.record_load(f"branch:{branch}", MAIN_ACCOUNTS, version, None, None, n, n, 0)
    return changes


PUBLISH_BRANCH_SQL = f"""
WITH n AS (SELECT *, true AS here FROM ({BRANCH_OVERLAY_SQL})),
o AS (SELECT *, true AS here FROM bank_accounts)
SELECT coalesce(o.account_id, n.account_id) AS account_id,
       CASE WHEN o.here IS NULL THEN 'INSERT' WHEN n.here IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       o.balance AS old_balance, n.balance AS new_balance, o.status AS old_status, n.status AS new_status
FROM o FULL JOIN n ON o.account_id = n.account_id
WHERE o.here IS NULL OR n.here IS NULL
   OR (o.customer_id, o.account_type, o.balance, o.currency, o.status, o.opened_at)
      IS DISTINCT FROM (n.customer_id, n.account_type, n.balance, n.currency, n.status, n.opened_at)
"""
