"""How much each feature added to the fraud probability of a transaction."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.model import FEATURES, score
from ledgerflow.session import materialize

BASELINE = {"amount": 250, "age": 45, "credit_limit": 25000, "tx_hour": 12}

# Weight of a feature's change after 0, 1, 2 or 3 others have changed: the share of the 24 orders
# of four features in which exactly those come before it.
WEIGHTS = [1 / 4, 1 / 12, 1 / 12, 1 / 4]


def explain_scores(model: PipelineModel, rows: DataFrame, baseline: dict[str, float] | None = None) -> DataFrame:
    """Shapley values of the four features for each row that ``model`` calls fraud.

    Features change one after another from the baseline's value to the row's.  A
    contribution is the mean change of the fraud probability over all orders, so the
    baseline's probability and the four contributions add up to the row's.  The 16 mixtures
    of a row are scored side by side and meet again in the task that made them, before rows
    are exchanged.  Every row needs a ``tx_id`` of its own.
    """
    usual = BASELINE | (baseline or {})
    types = dict(rows.dtypes)

    def mixture(changed: int) -> Column:
        return F.struct(F.lit(changed).alias("changed"), *[
            (F.col(f) if changed >> i & 1 else F.lit(usual[f])).cast(types[f]).alias(f) for i, f in enumerate(FEATURES)])

    every = range(2 ** len(FEATURES))
    fraud = materialize(score(model, rows).where("prediction = 1").select("tx_id", *FEATURES), "fraud-rows")
    mixed = fraud.select("tx_id", F.explode(F.array(*map(mixture, every))).alias("m")).select("tx_id", "m.*")
    scored = score(model, mixed).groupBy("tx_id").agg(
        *[F.max(F.when(F.col("changed") == k, F.col("fraud_probability"))).alias(f"p{k}") for k in every])

    def contribution(i: int) -> Column:
        steps = [WEIGHTS[k.bit_count()] * (F.col(f"p{k | 1 << i}") - F.col(f"p{k}")) for k in every if not k >> i & 1]
        return sum(steps[1:], steps[0])

    shares = scored.select("tx_id", F.col(f"p{every[-1]}").alias("fraud_probability"), F.col("p0").alias("baseline_probability"),
                           *[contribution(i).alias(f"{f}_contribution") for i, f in enumerate(FEATURES)])
    greatest = F.greatest(*[F.col(f"{f}_contribution") for f in FEATURES])
    return shares.withColumn("top_feature", F.coalesce(
        *[F.when(F.col(f"{f}_contribution") == greatest, F.lit(f)) for f in FEATURES]))
