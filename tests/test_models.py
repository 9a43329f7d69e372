import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarml.operators import boosting, metrics, models

FEATURES = ["col a", "col b"]


def make_rows(n, seed=7):
    """Three classes separated by the two features, with a little noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        target = rng.choice([3, 4, 4, 5, 5, 5])
        a = target * 2.0 + rng.gauss(0, 0.4)
        b = int(round(target * 10 + rng.gauss(0, 2)))
        rows.append((i, a, b, target))
    return rows


@pytest.fixture(scope="module")
def train_df(spark):
    return spark.createDataFrame(make_rows(600), "id long, `col a` double, `col b` int, target int").persist()


@pytest.fixture(scope="module")
def score_df(spark):
    return spark.createDataFrame(make_rows(200, seed=11), "id long, `col a` double, `col b` int, target int")


@pytest.fixture(scope="module")
def fitted(train_df):
    return {family: models.train(train_df, "target", FEATURES, family) for family in models.FAMILIES}


def majority_f1(df):
    rows = df.groupBy("target").count().collect()
    n = sum(r["count"] for r in rows)
    share = max(r["count"] for r in rows) / n
    return share * 2 * share / (share + 1)


@pytest.mark.parametrize("family", models.FAMILIES)
def test_every_family_beats_the_majority_class(fitted, score_df, family):
    scored = models.score(fitted[family], score_df)
    f1 = metrics.weighted_f1_value(scored, "target", "predicted_target")
    assert f1 > majority_f1(score_df) + 0.2


@pytest.mark.parametrize("family", models.FAMILIES)
def test_round_trip_with_overwrite(spark, fitted, train_df, score_df, scratch, family):
    path = f"{scratch}/{family}"
    models.save_model(models.train(train_df.limit(100), "target", FEATURES, family), path)
    models.save_model(fitted[family], path, overwrite=True)
    loaded = models.load_model(path)
    assert models.describe(loaded) == models.describe(fitted[family])
    both = models.score(loaded, models.score(fitted[family], score_df, prediction="a"), prediction="b")
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_reordered_columns_and_extra_column_give_same_predictions(fitted, score_df):
    model = fitted["logistic"]
    base = models.score(model, score_df).select("id", "predicted_target")
    shuffled = score_df.select("target", F.lit("x").alias("extra"), "`col b`", "id", "`col a`")
    again = models.score(model, shuffled).select("id", F.col("predicted_target").alias("again"))
    assert base.join(again, "id").where(F.col("predicted_target") != F.col("again")).count() == 0


def test_unlabelled_input_gets_original_class_values(fitted, score_df):
    scored = models.score(fitted["forest"], score_df.drop("target"))
    assert scored.count() == score_df.count()
    values = {r[0] for r in scored.select("predicted_target").distinct().collect()}
    assert values <= {3, 4, 5}


def test_invalid_features_give_null_and_rows_are_kept(spark, fitted):
    # Made-up rows: a null, a NaN and a fractional value in an integral column.
    rows = spark.createDataFrame(
        [(1, None, 30.0), (2, math.nan, 30.0), (3, 6.0, 30.5), (4, 10.0, 50.0)],
        "id long, `col a` double, `col b` double",
    )
    for family in models.FAMILIES:
        out = {r["id"]: (r["predicted_target"], r["ok"]) for r in models.score(fitted[family], rows, valid="ok").collect()}
        assert out[1] == (None, False) and out[2] == (None, False)
        assert out[3][1] and out[3][0] is not None
        assert out[4] == (5, True)


def test_scores_are_probabilities_or_margins(fitted, score_df):
    probs = models.score(fitted["logistic"], score_df, scores="s").select("s").collect()
    assert all(abs(sum(r["s"]) - 1.0) < 1e-9 and len(r["s"]) == 3 for r in probs)
    margins = models.score(fitted["boosted"], score_df, scores="s", prediction="p").collect()
    labels = models.describe(fitted["boosted"]).labels
    for r in margins:
        best = max(range(len(r["s"])), key=lambda i: r["s"][i])
        assert int(labels[best]) == r["p"]


def test_invalid_training_labels_raise(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1), (2.0, 2.0, None)], "`col a` double, `col b` double, target int")
    with pytest.raises(Exception):
        models.train(df, "target", FEATURES, "logistic", labels=["1"])


def test_invalid_training_rows_fail_by_default_and_can_be_skipped(spark, train_df, score_df):
    # Made-up invalid rows: a NaN feature, a null feature and a null label.
    bad = spark.createDataFrame(
        [(9001, math.nan, 40, 4), (9002, None, 40, 4), (9003, 8.0, 40, None)],
        "id long, `col a` double, `col b` int, target int",
    )
    dirty = train_df.unionByName(bad)
    with pytest.raises(Exception):
        models.train(dirty, "target", FEATURES, "logistic")
    skipped = models.train(dirty, "target", FEATURES, "logistic", on_invalid="skip")
    clean = models.train(train_df, "target", FEATURES, "logistic")
    a = models.score(skipped, score_df, prediction="a")
    b = models.score(clean, a, prediction="b")
    assert b.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_names_with_dots_and_spaces(spark):
    rows = [(float(i % 3), float(i % 3) * 2 + 0.1 * (i % 5), i % 3) for i in range(90)]
    df = spark.createDataFrame(rows, "`x.1` double, `y z` double, `the label` int")
    model = models.train(df, "the label", ["x.1", "y z"], "forest")
    scored = models.score(model, df)
    assert "predicted_the label" in scored.columns
    assert scored.where(F.col("`predicted_the label`") == F.col("`the label`")).count() >= 80


def test_partitioning_does_not_change_a_fit(train_df, score_df):
    many = train_df.union(train_df.limit(1).crossJoin(train_df.sparkSession.range(3000)).drop("id").select(F.lit(0).alias("id"), "*"))
    found = []
    for rows in (many.coalesce(1), many.repartition(7), many.repartition(40, "target")):
        model = models.train(rows, "target", FEATURES, "forest", {"num_trees": 5, "max_depth": 3})
        found.append(models.classifier_stage(model).toDebugString.split("\n", 1)[1])
    assert found[0] == found[1] == found[2]


def test_boosted_models_score_streams(spark, fitted, score_df, scratch):
    score_df.write.parquet(f"{scratch}/rows")
    stream = spark.readStream.schema(score_df.schema).parquet(f"{scratch}/rows")
    scored = models.score(fitted["boosted"], stream).groupBy("predicted_target").count()
    query = scored.writeStream.outputMode("complete").format("memory").queryName("graded").trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch}/progress").start().awaitTermination()
    batch = models.score(fitted["boosted"], score_df).groupBy("predicted_target").count()
    assert sorted(spark.table("graded").collect()) == sorted(batch.collect())


def test_margins_as_columns_equal_the_stock_scorer(fitted, score_df):
    stock = fitted["boosted"].transform(score_df).select("id", F.col(models.PREDICTED).alias("stock"))
    both = models.score(fitted["boosted"], score_df, prediction="own").join(stock, "id")
    assert both.count() == score_df.count() and both.where("own <> stock").count() == 0


def test_logistic_regression_does_not_shuffle_its_rows(monkeypatch, train_df, fitted):
    monkeypatch.setattr(models, "arrange", lambda *_: pytest.fail("rows were moved"))
    again = models.train(train_df.repartition(5), "target", FEATURES, "logistic")
    a, b = (models.classifier_stage(m).coefficientMatrix.toArray() for m in (again, fitted["logistic"]))
    assert abs(a - b).max() < 1e-6 * abs(b).max()


def test_boosted_classes_share_their_passes_and_equal_stock_models(spark, train_df, score_df):
    params, tracker, jobs = {"max_iter": 3, "max_depth": 3}, spark.sparkContext.statusTracker(), []
    twice = train_df.withColumn("target", F.col("target") * 2 + F.col("id").cast("int") % 2)
    for i, rows in enumerate((train_df, twice)):  # three and six classes
        spark.sparkContext.setJobGroup(f"boosted-{i}", "boosted")
        model = models.train(rows, "target", FEATURES, "boosted", params)
        jobs.append(len(tracker.getJobIdsForGroup(f"boosted-{i}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert abs(jobs[0] - jobs[1]) <= 3
    prepared = models.arrange(twice.select("target", *[F.col(f"`{f}`").cast("double") for f in FEATURES]), 600)
    labels = models.describe(model).labels
    prepared = models.label_indexer(labels, "target", models.LABEL_INDEX).transform(prepared)
    assembler = models.VectorAssembler(inputCols=FEATURES, outputCol=models.VECTOR)
    stock = models.make_classifier("boosted", params).fit(assembler.transform(prepared))
    for own, other in zip(models.classifier_stage(model).models, stock.models, strict=True):
        assert own.treeWeights == other.treeWeights
        for row in assembler.transform(score_df.limit(20)).collect():
            assert abs(own.predictRaw(row[models.VECTOR])[1] - other.predictRaw(row[models.VECTOR])[1]) < 1e-9


def test_sums_of_nodes_equal_plain_sums_at_every_level():
    rng, depth = np.random.default_rng(5), boosting.SHALLOW + 2
    bins = rng.integers(0, boosting.BINS, (3, 4_000)).astype(np.uint8)
    labels, margins = rng.integers(0, 2, 4_000).astype(np.int16), rng.normal(size=(2, 4_000))
    trees = [boosting.Tree.of_depth(depth) for _ in range(2)]
    for tree in trees:
        inner = rng.random(2**depth - 1) < 0.9
        tree.feature[: len(inner)] = np.where(inner, rng.integers(0, 3, len(inner)), -1)
        tree.bin[: len(inner)] = rng.integers(0, boosting.BINS, len(inner))
    for level in range(depth):
        found = dict(boosting._sums((bins, labels, margins), trees, level))
        for k, tree in enumerate(trees):
            at = np.zeros(4_000, int)
            for _ in range(level):
                feature = tree.feature[at]
                right = (feature >= 0) & (bins[feature, np.arange(4_000)] > tree.bin[at])
                at = 2 * at + 1 + right
            residual = boosting._residuals(margins[k], labels == k)
            for node in {n for n in at.tolist() if tree.open(n)}:
                rows = at == node
                for f in range(3):
                    sums = [np.bincount(bins[f, rows], residual[rows] ** p, boosting.BINS) for p in range(3)]
                    assert np.allclose(found[k, node][:, f], sums, atol=1e-9)


def test_nodes_are_not_looked_up_row_by_row_near_the_root():
    # Looking up each row's node took most of the time of a pass.
    class Watched(np.ndarray):
        def take(self, *_):
            raise AssertionError("rows were looked up")

    tree = boosting.Tree.of_depth(2)
    tree.feature[:3], tree.bin[:3] = [0, 1, -1], [4, 2, 0]
    bins = np.array([[4, 4, 5], [2, 3, 0]], np.uint8)
    tree.feature, tree.bin = tree.feature.view(Watched), tree.bin.view(Watched)
    assert tree.nodes(bins, 2).tolist() == [3, 4, 5]
