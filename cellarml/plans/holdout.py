"""Holdout predictions, scores and reports for models trained on the labelled
pool.  Each function takes a Spark session and the folder holding the tables,
trains what it needs, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.time import utc_month
from cellarml.operators import metrics, models
from cellarml.operators.labels import fit_labels, label_dictionary
from cellarml.plans.labels import TRAINING_LABEL_DICTIONARY_SQL, VALID_HOLDOUT_ROWS_SQL
from cellarml.plans.samples import (
    evaluation_rows,
    fit_family,
    scored_samples,
    training_rows,
    valid_requests,
)
from cellarml.sources.tables import FEATURES, LABEL, read_table

PREDICTED = "predicted_quality"


def _dictionary_frame(spark: SparkSession, labels: list[str]) -> DataFrame:
    """The model's dictionary as (class_index, class_value) rows; at most
    MAX_CLASSES rows, so it is safe to broadcast."""
    rows = [(i, int(v)) for i, v in enumerate(labels)]
    return F.broadcast(spark.createDataFrame(rows, "class_index int, class_value int"))


def holdout_predictions(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    """One row per distinct valid holdout sample: sample_id, quality and the
    predicted original grade."""
    model = fit_family(spark, tables_dir, family)
    scored = models.score(model, scored_samples(spark, tables_dir), prediction=PREDICTED)
    return scored.select("sample_id", "quality", PREDICTED)


def logistic_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_predictions(spark, tables_dir, "logistic")


def forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_predictions(spark, tables_dir, "forest")


def boosted_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_predictions(spark, tables_dir, "boosted")


def _class_scores(spark: SparkSession, tables_dir: str, family: str, name: str) -> DataFrame:
    model = fit_family(spark, tables_dir, family)
    labels = models.describe(model).labels
    scored = models.score(model, scored_samples(spark, tables_dir), scores="__scores")
    exploded = scored.select("sample_id", F.posexplode("__scores").alias("class_index", name))
    return exploded.join(_dictionary_frame(spark, labels), "class_index").select(
        "sample_id", "class_value", name
    )


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and class, the logistic model's probability."""
    return _class_scores(spark, tables_dir, "logistic", "probability")


def one_vs_rest_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and class, the raw positive-class margin of that class's
    boosted model.  These are scores, not probabilities."""
    return _class_scores(spark, tables_dir, "boosted", "margin")


def _scored_evaluation(spark: SparkSession, tables_dir: str, family: str = "logistic") -> DataFrame:
    model = fit_family(spark, tables_dir, family)
    return models.score(model, evaluation_rows(spark, tables_dir), prediction=PREDICTED)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cc = metrics.confusion_counts(_scored_evaluation(spark, tables_dir), LABEL, PREDICTED)
    return cc.select(
        F.col("y").alias("quality"), F.col("p").alias(PREDICTED), F.col("n").cast("long").alias("n_rows")
    )


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = metrics.weighted_f1(_scored_evaluation(spark, tables_dir), LABEL, PREDICTED)
    return report.select(
        F.lit("logistic").alias("model_family"),
        F.col("n_rows").alias("n_valid"),
        "n_correct",
        "accuracy",
        "weighted_f1",
    )


def monthly_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored_evaluation(spark, tables_dir).withColumn("month", utc_month(F.col("measured_at")))
    return metrics.weighted_f1(scored, LABEL, PREDICTED, by=["month"]).select(
        "month", "n_rows", "accuracy", "weighted_f1"
    )


def producer_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored_evaluation(spark, tables_dir)
    return metrics.weighted_f1(scored, LABEL, PREDICTED, by=["winery_id"]).select(
        "winery_id", "n_rows", "weighted_f1"
    )


def prediction_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_family(spark, tables_dir, "logistic")
    scored = models.score(model, valid_requests(spark, tables_dir), prediction=PREDICTED)
    counts = scored.groupBy(utc_month(F.col("submitted_at")).alias("month"), PREDICTED).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    # Shares are taken over at most months x classes rows.
    per_month = Window.partitionBy("month")
    return counts.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(per_month))


def latest_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's quality on its row with the greatest loaded_at."""
    lab = read_table(spark, tables_dir, "lab_samples")
    latest = lab.groupBy("sample_id").agg(F.max(F.struct("loaded_at", "quality")).alias("latest"))
    return latest.select("sample_id", F.col("latest.quality").alias("known_quality"))


def rescoring_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_family(spark, tables_dir, "logistic")
    requests = valid_requests(spark, tables_dir).join(latest_grades(spark, tables_dir), "sample_id")
    requests = requests.where(F.col("known_quality").isNotNull())
    scored = models.score(model, requests, prediction=PREDICTED)
    return scored.agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col(PREDICTED) == F.col("known_quality")).alias("n_agree"),
    ).select(
        "n_requests",
        "n_agree",
        F.try_divide(F.col("n_agree").cast("double"), F.col("n_requests")).alias("agreement"),
    )


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trivial model that always predicts the most frequent training grade."""
    top = label_dictionary(training_rows(spark, tables_dir), LABEL).where(F.col("class_index") == 0).first()
    baseline = F.lit(top["class_value"] if top else None).cast("int")
    scored = evaluation_rows(spark, tables_dir).select(LABEL).withColumn(PREDICTED, baseline)
    report = metrics.weighted_f1(scored, LABEL, PREDICTED)
    return report.select(
        baseline.alias("class_value"),
        F.col("n_rows").alias("n_valid"),
        "accuracy",
        "weighted_f1",
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three families with their fixed parameters, add the baseline,
    and rank them by holdout weighted F1 on the same rows."""
    train = training_rows(spark, tables_dir).select(LABEL, *FEATURES).persist()
    evaluation = evaluation_rows(spark, tables_dir).select(LABEL, *FEATURES).persist()
    try:
        labels = fit_labels(train, LABEL)
        reports = []
        for family in models.FAMILIES:
            model = models.train(train, LABEL, FEATURES, family, labels=labels)
            scored = models.score(model, evaluation, prediction=PREDICTED)
            row = metrics.weighted_f1(scored, LABEL, PREDICTED).first()
            reports.append((family, int(row["n_rows"]), float(row["weighted_f1"])))
        base = majority_class_baseline(spark, tables_dir).first()
        reports.append(("baseline", int(base["n_valid"]), float(base["weighted_f1"])))
    finally:
        train.unpersist()
        evaluation.unpersist()
    table = spark.createDataFrame(reports, "model_family string, n_valid long, weighted_f1 double")
    return table.withColumn("rank", F.rank().over(Window.orderBy(F.col("weighted_f1").desc())).cast("int"))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted multinomial model as (class_value, term, coefficient) rows
    on the unscaled feature values, intercept included."""
    model = fit_family(spark, tables_dir, "logistic")
    info = models.describe(model)
    lr = models.classifier_stage(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k, value in enumerate(info.labels):
        rows.append((int(value), "intercept", float(intercepts[k])))
        for j, feature in enumerate(info.features):
            rows.append((int(value), feature, float(matrix[k][j])))
    schema = T.StructType(
        [
            T.StructField("class_value", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def request_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid request's eleven measurements as one array of
    doubles in training order, taken by name and never rounded."""
    return valid_requests(spark, tables_dir).select(
        "request_id", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features")
    )


# DuckDB SQL stating the same result; the test suite compares with it.
REQUEST_FEATURE_VECTORS_SQL = """
SELECT DISTINCT request_id,
       [fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
        total_sulfur_dioxide, density, ph, sulphates, alcohol]::DOUBLE[] AS features
FROM scoring_requests
WHERE NOT (fixed_acidity IS NULL OR isnan(fixed_acidity) OR volatile_acidity IS NULL OR isnan(volatile_acidity)
        OR citric_acid IS NULL OR isnan(citric_acid) OR residual_sugar IS NULL OR isnan(residual_sugar)
        OR chlorides IS NULL OR isnan(chlorides) OR free_sulfur_dioxide IS NULL OR isnan(free_sulfur_dioxide)
        OR total_sulfur_dioxide IS NULL OR isnan(total_sulfur_dioxide) OR density IS NULL OR isnan(density)
        OR ph IS NULL OR isnan(ph) OR sulphates IS NULL OR isnan(sulphates) OR alcohol IS NULL OR isnan(alcohol))
"""


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-parameter forest's feature importances (summing to 1), ranked:
    which measurements the grade depends on."""
    model = fit_family(spark, tables_dir, "forest")
    info = models.describe(model)
    importances = models.classifier_stage(model).featureImportances.toArray()
    rows = [(f, float(importances[i])) for i, f in enumerate(info.features)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    # Eleven rows: ranking them needs no partitioning.
    return table.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))


def color_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout quality of the logistic model per wine colour (trimmed, lower
    case; 'unknown' when missing), to see whether reds and whites are served
    alike."""
    scored = _scored_evaluation(spark, tables_dir).withColumn(
        "color", F.coalesce(F.lower(F.trim(F.col("color"))), F.lit("unknown"))
    )
    return metrics.weighted_f1(scored, LABEL, PREDICTED, by=["color"]).select(
        "color", "n_rows", "accuracy", "weighted_f1"
    )


def _majority_baseline_sql() -> str:
    return f"""
WITH d AS ({TRAINING_LABEL_DICTIONARY_SQL}),
b AS (SELECT class_value FROM d WHERE class_index = 0),
v AS ({VALID_HOLDOUT_ROWS_SQL}),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE quality = (SELECT class_value FROM b)) AS hits FROM v)
SELECT (SELECT class_value FROM b) AS class_value, n AS n_valid, hits / n AS accuracy,
       (hits / n) * 2 * (hits / n) / ((hits / n) + 1) AS weighted_f1
FROM s
"""


MAJORITY_CLASS_BASELINE_SQL = _majority_baseline_sql()
