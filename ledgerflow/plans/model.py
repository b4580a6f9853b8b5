"""The fraud model: features, seeded split, random forest, report, save/load and scoring.

Training rows are built by a join on executors and fed to MLlib's distributed
random forest; nothing is collected to the driver.  The key offset found at
training time is stored beside the model and reused by every scorer.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import json_values as J
from ledgerflow.operators.conform import fraud_label_col
from ledgerflow.operators.joins import EmptyInputError, offset_key_join, resolve_offset
from ledgerflow.session import materialize, path_exists

FEATURES = ["amount", "age", "credit_limit", "tx_hour"]
BINS = [f"{c}_bin" for c in FEATURES]
LABEL = "is_fraud"
SPLIT_SEED = 42
TEST_PERCENT = 20

# Forest settings: 100 trees, depth at most 12, seed 42, no class weights.
# Each tree level costs one pass in which every task ships statistics of size
# nodes x bins, so bins stay at 64 quantile cuts per feature; the node-id cache
# saves walking every tree from its root on each pass (it is checkpointed to
# the session's checkpoint folder).
ROWS_PER_TASK = 1_000_000
BROADCAST_CELLS = 2_000_000  # combinations of bins whose answers, 24 bytes each, every executor may hold
FOREST = {"numTrees": 100, "maxDepth": 12, "seed": 42, "maxBins": 64, "cacheNodeIds": True}


def training_features(tx: DataFrame, customers: DataFrame, offset: int | str = "auto",
                      extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per landed transaction matched to its landed customer: tx_id, features, label.

    ``extra`` columns (expressions over the joined row) are carried alongside.
    """
    j = offset_key_join(tx, customers, offset)
    return j.select("tx_id", "amount", "age", "credit_limit",
                    F.hour("tx_time").cast("int").alias("tx_hour"), fraud_label_col("status").alias(LABEL),
                    *extra)


def is_test_row(tx_id: Column | str = "tx_id", seed: int = SPLIT_SEED, percent: int = TEST_PERCENT) -> Column:
    """Test when md5('<seed>:<tx_id>')'s first 8 hex digits, as an integer, mod 100 fall below ``percent``.

    Depends only on the key and the seed, never on order or partitioning.
    """
    return split_slot(tx_id, seed) < percent


def split_slot(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """A number from 0 to 99 that depends only on the key and the seed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def train_test_split(tx: DataFrame) -> DataFrame:
    return tx.select("tx_id", is_test_row().alias("is_test"))


def count_bins(train: DataFrame, bins: int) -> tuple[Bucketizer, DataFrame]:
    """Quantile bins of the features, and the rows with every feature present counted by bins and label; refuses empty or one-class data."""
    complete = train.dropna(subset=FEATURES + [LABEL])
    classes = complete.agg(F.count("*").alias("n"), F.count_distinct(LABEL).alias("k")).first()
    if classes["n"] == 0:
        raise EmptyInputError("no training rows")
    if classes["k"] < 2:
        raise EmptyInputError("training rows hold a single class")
    binning = QuantileDiscretizer(numBuckets=bins, inputCols=FEATURES, outputCols=BINS).fit(complete)
    counted = binning.transform(complete).groupBy(*BINS, LABEL).agg(F.count("*").cast("double").alias("n"))
    return binning, materialize(counted, "binned-features")


def fit_forest(train: DataFrame, **settings) -> PipelineModel:
    """Fit on rows with every feature present; refuses empty or one-class data.  ``settings`` replace single values of ``FOREST``.

    The forest makes one pass over its input per tree level and node group, and keeps
    the drawn samples and node ids of all trees for each input row.  It tells values
    apart by quantile bins only, so rows are binned first, and rows with the same bins
    and label are counted and fitted as one row of that weight.  There are at most as
    many of these as combinations of bins, however many rows were given.  The bootstrap
    draws them as wholes.
    """
    return grow_forest(*count_bins(train, (FOREST | settings)["maxBins"]), **settings)


def grow_forest(binning: Bucketizer, counted: DataFrame, **settings) -> PipelineModel:
    """The forest over rows that ``count_bins`` counted.

    They are spread over the cluster's cores, or over more tasks when there are more than
    ``ROWS_PER_TASK`` for each.  Each task has them in order: neighbours then fall into the
    same tree nodes, whose statistics are still in the processor's cache, and the same
    rows are drawn in every run.
    """
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol="n", **(FOREST | settings))
    tasks = max(counted.sparkSession.sparkContext.defaultParallelism, -(-counted.count() // ROWS_PER_TASK))
    assembler = VectorAssembler(inputCols=BINS, outputCol="features", handleInvalid="error")
    rows = counted.repartition(tasks, *BINS, LABEL).sortWithinPartitions(*BINS, LABEL)
    return PipelineModel([binning, *Pipeline(stages=[assembler, forest]).fit(rows).stages])


def all_combinations(spark: SparkSession, sizes: list[int]) -> DataFrame:
    """Every combination of bins, numbered as in ``score``."""
    rest, bins = F.col("id"), []
    for name, size in reversed(list(zip(BINS, sizes))):
        bins.append((rest % size).cast("double").alias(name))
        rest = F.floor(rest / size)
    return spark.range(math.prod(sizes)).select(F.col("id").alias("_cell"), *bins)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (int) and class-1 ``fraud_probability``; rows missing a feature stay unscored.

    Walking all trees costs far more than reading a row, and rows with the same bins get
    the same answer.  So each combination of bins in ``rows`` is scored once and the rows
    look their answer up; ``rows`` are read twice for that.  A stream can be read only once, so
    every possible combination is scored before it starts; if these are more than
    ``BROADCAST_CELLS``, its rows are scored one by one.  A required feature column absent from
    ``rows`` is an error; extra columns pass through.
    """
    missing = [c for c in FEATURES if c not in rows.columns]
    if missing:
        raise ValueError(f"scoring input lacks {missing}")
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    # Incomplete rows go through on stand-in zeros and have their answer blanked.
    others = [c for c in rows.columns if c not in FEATURES]
    inputs = rows.select(*others, complete.alias("_complete"), *[F.col(c).alias(f"_given_{c}") for c in FEATURES],
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    binning, forest = model.stages[0], PipelineModel(model.stages[1:])
    binned, p = binning.transform(inputs), vector_to_array("probability")[1].alias("_p")
    sizes = [len(splits) - 1 for splits in binning.getSplitsArray()] if isinstance(binning, Bucketizer) else []
    cells = math.prod(sizes)
    if not sizes or rows.isStreaming and cells > BROADCAST_CELLS:  # a model may also take plain values
        scored = forest.transform(binned).select("*", p)
    else:
        cell = F.lit(0).cast("bigint")
        for name, size in zip(BINS, sizes):
            cell = cell * size + F.col(name).cast("bigint")
        binned = binned.withColumn("_cell", cell)
        asked = all_combinations(rows.sparkSession, sizes) if rows.isStreaming else binned.select("_cell", *BINS).dropDuplicates(["_cell"])
        answers = forest.transform(asked).select("_cell", p)
        if rows.isStreaming:  # written once, not worked out again in every micro-batch
            answers = materialize(answers, "answers")
        scored = binned.join(F.broadcast(answers) if cells <= BROADCAST_CELLS else answers, "_cell")
    return scored.select(
        *others, *[F.col(f"_given_{c}").alias(c) for c in FEATURES],
        F.when(F.col("_complete"), F.when(F.col("_p") > 0.5, 1).otherwise(0)).cast("int").alias("prediction"),
        F.when(F.col("_complete"), F.col("_p")).alias("fraud_probability"))


def decision(prediction: Column | str = "prediction", probability: Column | str = "fraud_probability"):
    """The service's answer: status and a one-line explanation with the percentage to two decimals."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    prob = F.col(probability) if isinstance(probability, str) else probability
    status = F.when(pred == 1, F.lit("FLAGGED")).otherwise(F.lit("AUTHORIZED"))
    pct = F.regexp_replace(F.format_number(prob * 100, 2), ",", "")
    explanation = F.concat(F.lit("Fraud probability is "), pct, F.lit("%. Transaction is "), status, F.lit("."))
    return F.when(pred.isNotNull(), status).alias("status"), F.when(pred.isNotNull(), explanation).alias("explanation")


def score_decision(tx: DataFrame, cap: float = 50000.0) -> DataFrame:
    """The decision for stand-in scores ``p = min(max(amount, 0), cap) / cap`` of each transaction."""
    p = (F.least(F.greatest(F.col("amount").cast("double"), F.lit(0.0)), F.lit(cap)) / F.lit(cap))
    base = tx.where(F.col("amount").isNotNull()).select(
        "tx_id", p.alias("p")).withColumn("prediction", F.when(F.col("p") > 0.5, 1).otherwise(0))
    status, explanation = decision("prediction", "p")
    return base.select("tx_id", status, explanation)


def classification_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    A row counts once, or as many times as its column ``weight`` says.

    One aggregate pass gives the four confusion counts; the report rows are
    expressions over that single row.  A zero denominator gives 0.
    """
    l, p = F.col(label), F.col(prediction)

    def count(condition):
        return F.count_if(condition) if weight is None else F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))

    c = pairs.agg(count((l == 1) & (p == 1)).alias("tp"), count((l == 0) & (p == 1)).alias("fp"),
                  count((l == 1) & (p == 0)).alias("fn"), count((l == 0) & (p == 0)).alias("tn"),
                  count(F.lit(True)).alias("n"))

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return div(2 * pr * rc, pr + rc)

    p1, r1 = div(F.col("tp"), F.col("tp") + F.col("fp")), div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = div(F.col("tn"), F.col("tn") + F.col("fn")), div(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    m = c.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                 p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                 div(F.col("tp") + F.col("tn"), F.col("n")).alias("acc"), F.col("n"))
    w0, w1 = div(F.col("s0"), F.col("n")), div(F.col("s1"), F.col("n"))

    none = F.lit(None).cast("double")

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("class"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("bigint").alias("support"))

    # The five report rows are built from the one aggregate row, so the scored
    # input is read once.
    return m.select(F.inline(F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")))))


def rule_pairs(tx: DataFrame, limit: float = 10000) -> DataFrame:
    """(label, prediction) pairs of the amount rule against the stored status."""
    return tx.where(F.col("amount").isNotNull()).select(
        fraud_label_col("status").alias("label"),
        F.when(F.col("amount") > F.lit(limit), 1).otherwise(0).alias("prediction"))


# Model storage: the fitted pipeline plus its training info (offset, row counts).

def save_model(model: PipelineModel, path: str, info: dict) -> None:
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/info")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved model; a path holding no model is an error.

    The info is written last, so a path without it holds no finished model.  Errors
    while reading a model that is there are passed on as they are.
    """
    if not path_exists(spark, f"{path}/info/_SUCCESS"):
        raise FileNotFoundError(f"no fraud model saved at {path}")
    return PipelineModel.load(f"{path}/pipeline"), json.loads(spark.read.text(f"{path}/info").first()[0])


def train_fraud_model(tx: DataFrame, customers: DataFrame, offset: int | str = "auto"):
    """Fit on the training split; returns (model, info, features with ``is_test``).

    The features are written once: the class check, the fit and the scoring all read them.
    """
    off = resolve_offset(tx, customers, offset)
    feats = materialize(training_features(tx, customers, off).withColumn("is_test", is_test_row()), "features")
    model = fit_forest(feats.where(~F.col("is_test")))
    return model, {"offset": off, "features": FEATURES, **FOREST}, feats


RUNS_SCHEMA = ("num_trees int, max_depth int, accuracy double, precision double, recall double, f1 double, "
               "chosen boolean, test_accuracy double")


def examples(binning: Bucketizer, rows: DataFrame) -> DataFrame:
    """One of the rows for each combination of bins and label, and their number ``n``: a model with these bins scores them alike."""
    return (binning.transform(rows.dropna(subset=FEATURES)).groupBy(*BINS, LABEL)
            .agg(F.min(F.struct(*FEATURES)).alias("row"), F.count("*").alias("n")).select("row.*", LABEL, "n"))


def measures(model: PipelineModel, rows: DataFrame) -> dict[str, float]:
    """Accuracy, and precision, recall and F1 of class 1, over ``examples``."""
    report = {r["class"]: r for r in classification_report(score(model, rows), LABEL, "prediction", "n").collect()}
    return {"accuracy": report["accuracy"]["f1"], "precision": report["1"]["precision"],
            "recall": report["1"]["recall"], "f1": report["1"]["f1"]}


def tune_fraud_model(tx: DataFrame, customers: DataFrame, path: str,
                     trees: tuple[int, ...] = (20, 100), depths: tuple[int, ...] = (5, 12)) -> DataFrame:
    """Compare forest settings on validation rows, save the best model, and return the table of runs.

    Slots 0 to 19 are test rows, 20 to 39 validation, the rest fitting.  The greatest F1
    wins, ties go to fewer trees, then to less depth.  The winner is fitted again on fitting
    and validation rows; only then are the test rows used, for its ``test_accuracy``.
    The bins do not depend on the settings, so rows are binned and counted once for all runs.
    """
    spark = tx.sparkSession
    offset = resolve_offset(tx, customers)
    feats = materialize(training_features(tx, customers, offset).withColumn("slot", split_slot("tx_id")), "features")
    slot = F.col("slot")
    binning, fitting = count_bins(feats.where(slot >= 40), FOREST["maxBins"])
    validation = materialize(examples(binning, feats.where(slot.between(20, 39))), "validation")
    runs = []
    for n in trees:
        for depth in depths:
            fitted = grow_forest(binning, fitting, numTrees=n, maxDepth=depth)
            runs.append({"num_trees": n, "max_depth": depth, **measures(fitted, validation)})
    best = min(runs, key=lambda r: (-r["f1"], r["num_trees"], r["max_depth"]))
    settings = {"numTrees": best["num_trees"], "maxDepth": best["max_depth"]}
    final = fit_forest(feats.where(slot >= 20), **settings)
    save_model(final, path, {"offset": offset, "features": FEATURES, **FOREST, **settings})
    test_accuracy = measures(final, examples(final.stages[0], feats.where(slot < 20)))["accuracy"]
    rows = [(r["num_trees"], r["max_depth"], r["accuracy"], r["precision"], r["recall"], r["f1"], r is best,
             test_accuracy if r is best else None) for r in runs]
    spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/runs")
    return spark.read.parquet(f"{path}/runs")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of input files (names, sizes, times), so a stored model is reused only for the same data."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    parts.append(json.dumps([FOREST, BINS], sort_keys=True))
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()[:16]


def fraud_model(spark: SparkSession, tx: DataFrame, customers: DataFrame, model_path: str,
                retrain: bool = False):
    """The model stored at ``model_path``, fitted and saved first when absent."""
    if not retrain:
        try:
            return load_model(spark, model_path)
        except FileNotFoundError:
            pass
    model, info, _ = train_fraud_model(tx, customers)
    save_model(model, model_path, info)
    return load_model(spark, model_path)


def score_drift(model: PipelineModel, tx: DataFrame, customers: DataFrame, offset: int) -> DataFrame:
    """Per day of transaction time: rows scored, share predicted fraud and share actually flagged.

    A model going stale shows as the two shares drifting apart.  Scoring is
    one pass over the matched rows and the daily figures one aggregate.
    """
    feats = training_features(tx, customers, offset, (F.to_date("tx_time").alias("tx_day"),))
    scored = score(model, feats)
    return (scored.where(F.col("prediction").isNotNull()).groupBy("tx_day")
            .agg(F.count("*").alias("scored_count"),
                 F.avg(F.col("prediction").cast("double")).alias("predicted_share"),
                 F.avg(F.col(LABEL).cast("double")).alias("flagged_share")))


def request_features(requests: DataFrame) -> DataFrame:
    """Service request bodies to features, with the first problem named when a body cannot be scored."""
    v = J.parse(F.col("body"))
    fields = {n: J.field(v, n) for n in FEATURES}
    reason = F.when(v.isNull(), F.lit("unparseable body")).when(~J.is_object(v), F.lit("body is not an object"))
    for n in FEATURES:
        reason = reason.when(J.is_missing(fields[n]), F.lit(f"missing {n}"))
        reason = reason.when(~J.is_number(fields[n]), F.lit(f"{n} is not a number"))
    values = [F.when(reason.isNull(), F.try_variant_get(fields[n], "$", "double")).alias(n) for n in FEATURES]
    return requests.select("request_id", *values, reason.alias("reason"))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Answer each logged request: prediction, probability, status and explanation, or a refusal reason."""
    scored = score(model, request_features(requests))
    status, explanation = decision()
    return scored.select("request_id", "prediction", "fraud_probability", status, explanation, "reason")
