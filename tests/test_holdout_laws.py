"""Laws tying the model reports together, on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from cellarml.operators import metrics
from cellarml.plans import holdout, quality
from cellarml.plans.samples import evaluation_rows
from cellarml.sources.tables import FEATURES


def test_probabilities_sum_to_one_and_pick_the_prediction(spark, small_tables):
    probs = holdout.class_probabilities(spark, small_tables)
    preds = holdout.logistic_holdout(spark, small_tables)
    sums = probs.groupBy("sample_id").agg(F.sum("probability").alias("s"), F.max_by("class_value", "probability").alias("top"))
    joined = sums.join(preds, "sample_id").collect()
    assert len(joined) == preds.count() > 0
    assert all(abs(r["s"] - 1.0) < 1e-9 and r["top"] == r["predicted_quality"] for r in joined)


def test_coefficients_reproduce_predictions(spark, small_tables):
    coef = holdout.logistic_coefficients(spark, small_tables).collect()
    table = {}
    for r in coef:
        table.setdefault(r["class_value"], {})[r["term"]] = r["coefficient"]
    rows = holdout.scored_samples(spark, small_tables).select("sample_id", *FEATURES).collect()
    preds = {r["sample_id"]: r["predicted_quality"] for r in holdout.logistic_holdout(spark, small_tables).collect()}
    for r in rows:
        scores = {c: t["intercept"] + sum(t[f] * float(r[f]) for f in FEATURES) for c, t in table.items()}
        assert max(scores, key=scores.get) == preds[r["sample_id"]]


def test_evaluation_report_matches_predictions(spark, small_tables):
    report = holdout.evaluation_report(spark, small_tables).first()
    cm = holdout.confusion_matrix(spark, small_tables)
    assert cm.agg(F.sum("n_rows")).first()[0] == report["n_valid"] == evaluation_rows(spark, small_tables).count()
    recomputed = metrics.weighted_f1(cm, "quality", "predicted_quality", weight="n_rows").first()["weighted_f1"]
    assert recomputed == pytest.approx(report["weighted_f1"], abs=1e-9)


def test_baseline_formula(spark, small_tables):
    base = holdout.majority_class_baseline(spark, small_tables).first()
    share = base["accuracy"]
    assert base["weighted_f1"] == pytest.approx(share * 2 * share / (share + 1), abs=1e-12)


def test_monthly_producer_and_mix_sums(spark, small_tables):
    n = evaluation_rows(spark, small_tables).count()
    assert holdout.monthly_f1(spark, small_tables).agg(F.sum("n_rows")).first()[0] == n
    assert holdout.producer_f1(spark, small_tables).agg(F.sum("n_rows")).first()[0] == n
    mix = holdout.prediction_mix_by_month(spark, small_tables).groupBy("month").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in mix.collect())


def test_every_table_yields_the_same_eleven_features(spark, small_tables):
    rows = quality.feature_selection(spark, small_tables).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    assert set(by_table) == {"lab_samples", "holdout_samples", "scoring_requests"}
    for table_rows in by_table.values():
        assert sorted(r["column_name"] for r in table_rows) == sorted(FEATURES)
        assert sorted(r["training_position"] for r in table_rows) == list(range(1, 12))


def test_importances_sum_to_one(spark, small_tables):
    rows = holdout.forest_feature_importances(spark, small_tables).collect()
    assert sorted(r["feature"] for r in rows) == sorted(FEATURES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert [r["rank"] for r in sorted(rows, key=lambda r: -r["importance"])] == list(range(1, 12))


def test_color_f1_covers_every_evaluation_row(spark, small_tables):
    rows = holdout.color_f1(spark, small_tables).collect()
    assert sum(r["n_rows"] for r in rows) == evaluation_rows(spark, small_tables).count()
    assert {r["color"] for r in rows} <= {"red", "white", "unknown"}


def test_feature_shift_is_zero_for_training(spark, small_tables):
    rows = quality.feature_shift_report(spark, small_tables).collect()
    assert len(rows) == 33
    assert all(abs(r["mean_shift"]) < 1e-12 for r in rows if r["table_name"] == "lab_samples")
