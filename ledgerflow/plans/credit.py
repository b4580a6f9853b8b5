"""Credit risk of customers: the probability of a HIGH risk profile from age, limit and balances."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.conform import landed_rows
from ledgerflow.operators.joins import EmptyInputError
from ledgerflow.plans.model import TEST_PERCENT, split_slot
from ledgerflow.session import materialize

FEATURES = ["age", "credit_limit", "total_balance", "lowest_balance", "account_count"]


def credit_features(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per landed customer; balances are 0 for a customer without accounts."""
    balances = (accounts.where(F.col("customer_id").isNotNull() & F.col("balance").isNotNull())
                .groupBy("customer_id")
                .agg(F.sum("balance").cast("double").alias("total_balance"),
                     F.min("balance").cast("double").alias("lowest_balance"),
                     F.count("*").cast("double").alias("account_count")))
    return (landed_rows(customers).join(balances, "customer_id", "left")
            .select(F.col("customer_id").cast("bigint").alias("customer_id"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
                    (F.col("risk_profile") == "HIGH").cast("double").alias("label"),
                    (split_slot("customer_id") < TEST_PERCENT).alias("held_out")))


def credit_scoring(customers: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Fit on customers that are not held out, save the model to ``path`` and score every customer.

    A logistic regression: its mean probability over the fitted rows equals their share
    of HIGH, so scores can be read as probabilities.
    """
    rows = materialize(credit_features(customers, accounts), "credit-features")
    fitting = rows.where(~F.col("held_out"))
    share = fitting.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        raise EmptyInputError("credit scoring needs fitting rows of both classes")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="label", featuresCol="features")]).fit(fitting)
    model.write().overwrite().save(path)
    return model.transform(rows).select(
        "customer_id", "held_out", vector_to_array("probability")[1].alias("high_risk_probability"))
