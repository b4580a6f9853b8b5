"""The fraud model: split, report, decision wording, bounds on held-out rows, save and load."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.joins import EmptyInputError
from ledgerflow.plans import explain, model, trials


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    tx = spark.read.parquet(f"{mid_dir}/bank_transactions.parquet")
    cust = spark.read.parquet(f"{mid_dir}/bank_customers.parquet")
    fitted, info, feats = model.train_fraud_model(tx, cust)
    return fitted, info, feats


def test_split_is_repeatable_and_near_a_fifth(spark, mid_dir):
    tx = spark.read.parquet(f"{mid_dir}/bank_transactions.parquet")
    a = model.train_test_split(tx)
    b = model.train_test_split(tx.repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("is_test").count() / a.count()
    assert 0.18 < share < 0.22


def test_report_example(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    rows = {r["class"]: r for r in model.classification_report(pairs).collect()}
    assert rows["1"].precision == 1.0 and rows["1"].recall == 0.5
    assert abs(rows["1"].f1 - 2 / 3) < 1e-12 and rows["accuracy"].f1 == 0.75
    assert rows["accuracy"].precision is None and rows["macro avg"].support == 4


def test_report_zero_denominator(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rows = {r["class"]: r for r in model.classification_report(pairs).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].f1 == 0.0 and rows["1"].support == 0


def test_decision_wording(spark):
    df = spark.createDataFrame([(1, 1, 0.87), (2, 0, 0.12345)], "tx_id int, prediction int, fraud_probability double")
    status, explanation = model.decision()
    got = [tuple(r) for r in df.select("tx_id", status, explanation).orderBy("tx_id").collect()]
    assert got == [(1, "FLAGGED", "Fraud probability is 87.00%. Transaction is FLAGGED."),
                   (2, "AUTHORIZED", "Fraud probability is 12.35%. Transaction is AUTHORIZED.")]


def test_score_decision_stand_in(spark):
    tx = spark.createDataFrame([(1, Decimal("43500.00")), (2, Decimal("-5.00")), (3, None)],
                               "tx_id bigint, amount decimal(10,2)")
    got = {r.tx_id: (r.status, r.explanation) for r in model.score_decision(tx).collect()}
    assert got == {1: ("FLAGGED", "Fraud probability is 87.00%. Transaction is FLAGGED."),
                   2: ("AUTHORIZED", "Fraud probability is 0.00%. Transaction is AUTHORIZED.")}


def test_one_class_training_is_refused(spark):
    rows = spark.createDataFrame([(1.0, 30, 5000.0, 3, 0)] * 5, "amount double, age int, credit_limit double, "
                                                                 "tx_hour int, is_fraud int")
    with pytest.raises(EmptyInputError):
        model.fit_forest(rows)


def test_equal_rows_are_fitted_as_one_row_of_their_weight(spark, monkeypatch):
    """Made-up rows: many copies of a few combinations count in full, without a training row for each."""
    seen = []
    monkeypatch.setattr(model, "materialize", lambda df, label: seen.append(df) or df)
    rows = spark.range(4000).selectExpr("id as tx_id", "if(id % 4 = 0, 20000D, 50D) as amount", "30 + int(id % 2) as age",
                                        "5000D as credit_limit", "12 as tx_hour", "int(id % 4 = 0 or id % 100 = 1) as is_fraud")
    fitted = model.fit_forest(rows, numTrees=5)
    assert [(df.count(), df.agg(F.sum("n")).first()[0]) for df in seen] == [(4, 4000)]
    scored = model.score(fitted, rows)
    assert scored.count() == 4000 and scored.where("prediction <> int(amount > 10000)").isEmpty()


def test_the_same_rows_give_the_same_forest_in_any_order(spark):
    """Made-up rows with labels that amounts explain only in part, so that other draws would give other trees."""
    rows = spark.range(6000).selectExpr("double(id % 50) as amount", "20 + int(id % 7) as age", "5000D as credit_limit",
                                        "int(id % 24) as tx_hour", "int(hash(id) % 100 + id % 50 > 40) as is_fraud")
    binning, counted = model.count_bins(rows, 64)
    trees = [model.grow_forest(binning, df, numTrees=3, maxDepth=4).stages[-1].toDebugString.split("\n", 1)[1]
             for df in (counted.orderBy("amount_bin", "n"), counted.orderBy(F.desc("tx_hour_bin"), "age_bin"))]
    assert trees[0] == trees[1]


def test_measures_over_counted_rows_equal_those_over_all_rows(trained):
    fitted, _, feats = trained
    rows = feats.where("is_test")
    counted = model.examples(fitted.stages[0], rows)
    scored = model.score(fitted, rows).where("prediction is not null")
    report = {r["class"]: r for r in model.classification_report(scored, model.LABEL, "prediction").collect()}
    assert model.measures(fitted, counted) == {"accuracy": report["accuracy"].f1, "precision": report["1"].precision,
                                               "recall": report["1"].recall, "f1": report["1"].f1}


def test_held_out_bounds(trained):
    fitted, info, feats = trained
    assert info["offset"] == 1000
    scored = model.score(fitted, feats.where("is_test"))
    rows = {r["class"]: r for r in model.classification_report(scored, "is_fraud", "prediction").collect()}
    assert 0.77 <= rows["accuracy"].f1 <= 0.87
    assert rows["1"].precision >= 0.9
    assert 0.25 <= rows["1"].recall <= 0.47
    big = scored.where("amount > 10000").agg(F.avg("prediction")).first()[0]
    small = scored.where("amount <= 500").agg(F.avg("prediction")).first()[0]
    assert big >= 0.95 and small <= 0.05


def test_examples_are_flagged_and_probability_matches_prediction(spark, trained):
    fitted, _, _ = trained
    ex = spark.createDataFrame([(1, 25000.0, 45, 5000.0, 14), (2, 50000.0, 45, 5000.0, 14),
                                (3, 100.0, 45, None, 14)],
                               "tx_id int, amount double, age int, credit_limit double, tx_hour int")
    got = {r.tx_id: r for r in model.score(fitted, ex.withColumn("extra", F.lit("ignored"))).collect()}
    assert got[1].prediction == 1 and got[2].prediction == 1
    assert got[3].prediction is None and got[3].fraud_probability is None
    with pytest.raises(ValueError):
        model.score(fitted, ex.drop("tx_hour"))


def test_save_and_load_give_the_same_scores(spark, trained, scratch):
    fitted, info, feats = trained
    model.save_model(fitted, f"{scratch}/m", info)
    model.save_model(fitted, f"{scratch}/m", info)  # overwrite an existing saved model
    loaded, info2 = model.load_model(spark, f"{scratch}/m")
    test = feats.where("is_test")
    a = sorted(map(tuple, model.score(fitted, test).select("tx_id", "prediction", "fraud_probability").collect()))
    b = sorted(map(tuple, model.score(loaded, test).select("tx_id", "prediction", "fraud_probability").collect()))
    assert a == b and info2 == info
    with pytest.raises(FileNotFoundError):
        model.load_model(spark, f"{scratch}/nothing-here")


def test_a_stream_looks_its_scores_up(spark, trained, scratch):
    fitted, _, feats = trained
    rows = feats.select("tx_id", *model.FEATURES).limit(500).unionByName(
        spark.createDataFrame([(-1, None, 40, 5000.0, 3)], "tx_id bigint, amount double, age int, credit_limit double, tx_hour int"))
    rows.write.parquet(f"{scratch}/landing")
    landed = spark.read.parquet(f"{scratch}/landing")
    scored = model.score(fitted, spark.readStream.schema(landed.schema).parquet(f"{scratch}/landing"))
    assert "rawPrediction" not in scored._jdf.queryExecution().analyzed().toString(), "the trees are walked for every row"
    scored.writeStream.format("memory").queryName("looked_up").option("checkpointLocation", f"{scratch}/ck").trigger(
        availableNow=True).start().awaitTermination()
    got, want = (sorted(map(tuple, df.collect())) for df in (spark.table("looked_up"), model.score(fitted, landed)))
    assert got == want and len(got) == 501


def test_request_refusals(spark, trained):
    fitted, _, _ = trained
    t = dt.datetime(2026, 5, 1)
    # made-up request bodies for the test
    bodies = ['{"amount": 30000, "age": 40, "credit_limit": 5000.0, "tx_hour": 99, "status": "X"}',
              '{"amount": "30000", "age": 40, "credit_limit": 5000.0, "tx_hour": 3}',
              '{"amount": 10, "age": null, "credit_limit": 5000.0, "tx_hour": 3}', '{"amount": 1']
    req = spark.createDataFrame([(i + 1, t, b) for i, b in enumerate(bodies)],
                                "request_id bigint, sent_at timestamp_ntz, body string")
    got = {r.request_id: r for r in model.score_requests(fitted, req).collect()}
    assert got[1].reason is None and got[1].prediction == 1 and got[1].status == "FLAGGED"
    assert all(got[i].reason is not None and got[i].prediction is None for i in (2, 3, 4))


def test_score_drift_matches_row_scores(spark, trained, mid_dir):
    fitted, info, _ = trained
    tx = spark.read.parquet(f"{mid_dir}/bank_transactions.parquet")
    cust = spark.read.parquet(f"{mid_dir}/bank_customers.parquet")
    drift = {r.tx_day: r for r in model.score_drift(fitted, tx, cust, info["offset"]).collect()}
    feats = model.training_features(tx, cust, info["offset"], (F.to_date("tx_time").alias("tx_day"),))
    rows = model.score(fitted, feats).select("tx_day", "prediction", "is_fraud").collect()
    want = {}
    for r in rows:
        n, p, f = want.get(r.tx_day, (0, 0, 0))
        want[r.tx_day] = (n + 1, p + r.prediction, f + r.is_fraud)
    assert set(drift) == set(want)
    for day, (n, p, f) in want.items():
        d = drift[day]
        assert d.scored_count == n
        assert d.predicted_share == pytest.approx(p / n) and d.flagged_share == pytest.approx(f / n)


def test_contributions_are_means_over_all_orders(spark, trained):
    fitted, _, _ = trained
    rows = spark.createDataFrame([(1, 25000.0, 30, 5000.0, 3), (2, 30000.0, 45, 25000.0, 12), (3, 20.0, 45, 25000.0, 12)],
                                 "tx_id int, amount double, age int, credit_limit double, tx_hour int")
    got = {r.tx_id: r for r in explain.explain_scores(fitted, rows).collect()}
    assert set(got) == {1, 2}, "only transactions called fraud are explained"
    usual, own = list(explain.BASELINE.values()), [25000.0, 30, 5000.0, 3]
    mixtures = [(k, *[float(own[i] if k >> i & 1 else usual[i]) for i in range(4)]) for k in range(16)]
    p = {r.k: r.fraud_probability for r in model.score(fitted, spark.createDataFrame(
        mixtures, "k int, amount double, age double, credit_limit double, tx_hour double")).collect()}
    want = [0.0] * 4
    for order in itertools.permutations(range(4)):
        changed = 0
        for i in order:
            want[i] += (p[changed | 1 << i] - p[changed]) / 24
            changed |= 1 << i
    assert [got[1][f"{f}_contribution"] for f in model.FEATURES] == pytest.approx(want, abs=1e-12)
    assert got[1].fraud_probability == p[15] and got[1].baseline_probability == p[0]
    # a feature equal to the baseline's adds exactly nothing
    assert [got[2][f"{f}_contribution"] for f in ("age", "credit_limit", "tx_hour")] == [0, 0, 0]
    assert got[2].top_feature == "amount"


def test_a_trial_leaves_main_as_it_is(spark, trained, mid_dir, scratch):
    fitted, info, _ = trained
    tx = spark.read.parquet(f"{mid_dir}/bank_transactions.parquet")
    cust = spark.read.parquet(f"{mid_dir}/bank_customers.parquet")
    for _ in range(2):  # a repeated trial replaces its decisions
        trials.decide_on_branch(fitted, tx, cust, info["offset"], scratch, "trial")
    with pytest.raises(ValueError):
        trials.decide_on_branch(fitted, tx, cust, info["offset"], scratch, "main")
    assert trials.transactions_on(tx, scratch).exceptAll(tx).isEmpty()
    scores = {r.tx_id: r.prediction for r in model.score(
        fitted, model.training_features(tx, cust, info["offset"])).select("tx_id", "prediction").collect()}
    want = {}
    for r in tx.collect():
        if None in (r.user_id, r.merchant_id, r.amount, r.tx_time, r.status):
            continue
        main = r.status == "FLAGGED"
        branch = scores[r.tx_id] == 1 if r.tx_id in scores else main
        counts = want.setdefault(r.location, [0] * 5)
        for i, x in enumerate((True, main, branch, branch and not main, main and not branch)):
            counts[i] += x
    got = {r.city: list(r[1:]) for r in trials.compare_flagged(tx, scratch, "trial").collect()}
    assert got == want
