"""A new fraud model's decisions on a branch of the transactions, beside production.

A branch is a folder of changed statuses.  The transactions are neither copied nor
changed; readers name the branch they want to see.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.conform import landed_transactions
from ledgerflow.plans.model import decision, score, training_features

MAIN = "main"


def decide_on_branch(model: PipelineModel, tx: DataFrame, customers: DataFrame, offset: int, root: str, branch: str) -> None:
    """Store the statuses that ``model`` would give on ``branch``, for transactions where they differ; a rerun replaces them."""
    if branch == MAIN:
        raise ValueError("a trial needs a branch of its own")
    rows = training_features(tx, customers, offset, (F.col("status").alias("old_status"),))
    decided = score(model, rows).select("tx_id", "old_status", decision()[0].alias("status"))
    (decided.where("status is not null and status <> old_status").select("tx_id", "status")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/{branch}"))


def transactions_on(tx: DataFrame, root: str, branch: str = MAIN) -> DataFrame:
    """Transactions as readers of ``branch`` see them."""
    if branch == MAIN:
        return tx
    changed = tx.sparkSession.read.parquet(f"{root}/{branch}").select("tx_id", F.col("status").alias("_status"))
    return (tx.join(changed, "tx_id", "left").withColumn("status", F.coalesce("_status", "status")).select(tx.columns))


def compare_flagged(tx: DataFrame, root: str, branch: str) -> DataFrame:
    """Per city of landed transactions: those flagged on main, on the branch, and on only one of them."""
    main = landed_transactions(transactions_on(tx, root)).withColumn("_main", F.col("status") == "FLAGGED")
    both = transactions_on(main, root, branch).select(F.col("location").alias("city"), "_main",
                                                      (F.col("status") == "FLAGGED").alias("_branch"))
    return both.groupBy("city").agg(
        F.count("*").alias("transaction_count"), F.count_if("_main").alias("flagged_main"),
        F.count_if("_branch").alias("flagged_branch"), F.count_if(F.expr("_branch and not _main")).alias("newly_flagged"),
        F.count_if(F.expr("_main and not _branch")).alias("cleared"))
