"""Jobs over delimited files: train on one labelled file, validate on
another, save the model; or evaluate a saved model on a labelled file.

These take file paths like the command-line trainers they replace.  Columns
are bound by their cleaned header names (quotes removed, trimmed, lower
case, inner spaces as '_'); features are the given names, or by default every
column except the label and those the caller excludes, in the training file's
order.  A feature column that holds text fails the job.  The label
dictionary and feature order are saved with the model, so a validation or
test file may order its columns differently, carry extra columns, or hold
classes in other proportions without changing what an index means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.columns import clean_name_text, feature_columns
from cellarml.operators import metrics, models
from cellarml.sources.delimited import ColumnMismatch, read_delimited


def _load(spark: SparkSession, path: str, sep: str, label: str) -> DataFrame:
    df = read_delimited(spark, path, sep, infer_schema=True)
    if label not in df.columns:
        raise ColumnMismatch(f"no label column {label!r} in {path!r} read with {sep!r}; found {df.columns}")
    return df


def _require_numbers(df: DataFrame, features: Sequence[str], path: str) -> None:
    text = [f for f in features if not isinstance(df.schema[f].dataType, T.NumericType)]
    if text:
        raise ColumnMismatch(f"feature columns {text} of {path!r} hold values that are not numbers")


def train_files_job(
    spark: SparkSession,
    train_path: str,
    validate_path: str,
    model_path: str,
    family: str = "logistic",
    label: str = "quality",
    features: Sequence[str] | None = None,
    sep: str = ";",
    params: dict | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Train a family on a labelled file, save it (replacing any model at
    ``model_path``), and report rows used, classes and the saved model's
    weighted F1 on the validation file.  Rows with an empty or NaN field are
    skipped."""
    label = clean_name_text(label)
    train = _load(spark, train_path, sep, label)
    if features:
        features = [clean_name_text(f) for f in features]
    else:
        features = feature_columns(train, label, [clean_name_text(c) for c in exclude], numeric_only=False)
    _require_numbers(train, features, train_path)
    rows = models.valid_rows(train, features, label)
    model = models.train(rows, label, features, family, params)
    models.save_model(model, model_path, overwrite=True)
    report = evaluate_files_job(spark, validate_path, model_path, sep)
    return report.select(
        "model_family",
        F.lit(rows.count()).cast("long").alias("n_train"),
        "n_valid",
        F.lit(len(models.describe(model).labels)).alias("n_classes"),
        "weighted_f1",
    )


def evaluate_files_job(spark: SparkSession, test_path: str, model_path: str, sep: str = ";") -> DataFrame:
    """Score a labelled file with a saved model of any family and report
    rows scored and weighted F1; the saved dictionary is never refitted."""
    model = models.load_model(model_path)
    info = models.describe(model)
    test = _load(spark, test_path, sep, info.label)
    missing = [f for f in info.features if f not in test.columns]
    if missing:
        raise ColumnMismatch(f"{test_path!r} lacks features {missing}; found {test.columns}")
    _require_numbers(test, info.features, test_path)
    scored = models.score(model, models.valid_rows(test, info.features, info.label), prediction="__predicted")
    report = metrics.weighted_f1(scored, info.label, "__predicted")
    return report.select(F.lit(info.family).alias("model_family"), F.col("n_rows").alias("n_valid"), "weighted_f1")


def score_file_job(spark: SparkSession, path: str, model_path: str, sep: str = ";") -> DataFrame:
    """Every row of a file, labelled or not, with its predicted class value."""
    model = models.load_model(model_path)
    df = read_delimited(spark, path, sep, infer_schema=True)
    return models.score(model, df, valid="valid")
