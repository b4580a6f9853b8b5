"""Reading the operational snapshot tables and the landed feed from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "bank_transactions", "bank_customers", "bank_merchants", "bank_accounts",
    "feed_lines", "score_requests", "branch_edits",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters into it, so a
    job that needs two columns reads two columns.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to every table of one folder, by attribute."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        short = {"transactions": "bank_transactions", "customers": "bank_customers",
                 "merchants": "bank_merchants", "accounts": "bank_accounts"}
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, short.get(name, name))
