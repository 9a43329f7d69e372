import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cellarml.operators import metrics


def pairs(spark, rows):
    return spark.createDataFrame(rows, "y int, p int")


def f1_of(spark, rows):
    return metrics.weighted_f1_value(pairs(spark, rows), "y", "p")


def test_never_predicted_class_contributes_zero(spark):
    rows = [(5, 5), (5, 5), (5, 6), (6, 6), (6, 5), (7, 6)]
    assert f1_of(spark, rows) == pytest.approx(0.466667, abs=1e-6)


def test_only_predicted_class_has_no_weight(spark):
    rows = [(5, 5), (5, 9), (6, 6)]
    assert f1_of(spark, rows) == pytest.approx(0.777778, abs=1e-6)


def test_null_truth_is_ignored_and_null_prediction_is_wrong(spark):
    rows = [(5, 5), (None, 5), (6, None), (6, 6)]
    report = metrics.weighted_f1(pairs(spark, rows), "y", "p").first()
    assert report["n_rows"] == 3
    assert report["n_correct"] == 2
    # class 5: support 1, predicted 1 (the null-truth row is dropped), tp 1 -> 1.0
    # class 6: support 2, predicted 1, tp 1 -> 2/3
    assert report["weighted_f1"] == pytest.approx((1 * 1.0 + 2 * (2 / 3)) / 3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_mllib_evaluator(spark, seed):
    rng = random.Random(seed)
    rows = [(c, c if rng.random() < 0.6 else rng.randint(0, 4)) for c in (rng.randint(0, 4) for _ in range(400))]
    df = pairs(spark, rows)
    ours = metrics.weighted_f1_value(df, "y", "p")
    evaluator = MulticlassClassificationEvaluator(labelCol="yd", predictionCol="pd", metricName="f1")
    theirs = evaluator.evaluate(df.select(F.col("y").cast("double").alias("yd"), F.col("p").cast("double").alias("pd")))
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_grouped_f1_equals_per_group_f1(spark):
    rows = [("a", 1, 1), ("a", 1, 2), ("a", 2, 2), ("b", 1, 1), ("b", 3, 1)]
    df = spark.createDataFrame(rows, "g string, y int, p int")
    grouped = {r["g"]: r["weighted_f1"] for r in metrics.weighted_f1(df, "y", "p", by=["g"]).collect()}
    for g in ("a", "b"):
        alone = metrics.weighted_f1_value(df.where(F.col("g") == g), "y", "p")
        assert grouped[g] == pytest.approx(alone)


def test_weighted_counts_equal_expanded_rows(spark):
    counts = spark.createDataFrame([(1, 1, 3), (1, 2, 1), (2, 2, 2)], "y int, p int, n long")
    expanded = pairs(spark, [(1, 1)] * 3 + [(1, 2)] + [(2, 2)] * 2)
    a = metrics.weighted_f1(counts, "y", "p", weight="n").first()["weighted_f1"]
    assert a == pytest.approx(metrics.weighted_f1_value(expanded, "y", "p"))


def test_per_class_law(spark):
    rows = [(5, 5), (5, 6), (6, 6), (7, 8), (7, 7), (3, 3)]
    df = pairs(spark, rows)
    per_class = metrics.per_class_metrics(df, "y", "p").collect()
    by_class = {r["class_value"]: r for r in per_class}
    assert set(by_class) == {3, 5, 6, 7, 8}
    assert by_class[8]["support"] == 0 and by_class[8]["recall"] is None and by_class[8]["f1"] == 0.0
    total = sum(r["support"] for r in per_class)
    law = sum(r["support"] * r["f1"] for r in per_class) / total
    assert law == pytest.approx(metrics.weighted_f1_value(df, "y", "p"))
