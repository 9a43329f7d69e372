"""Tuning by three-fold cross-validation: one-vs-rest boosted trees over the
search-grid table on the labelled pool (folds: sample_id mod 3), and random
forests on the graded uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.folds import hashed_fold, key_fold
from cellarml.operators import models, tuning
from cellarml.plans.jobs import evaluate_model
from cellarml.plans.samples import evaluation_rows, training_rows
from cellarml.plans.uploads import ingest_lab_files_job
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import FEATURES, LABEL, read_table

FOLDS = 3
FAMILY = "boosted"


def parameter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.grid_table(spark, tuning.expand_grid(read_table(spark, tables_dir, "search_grid")))


def _candidates(spark: SparkSession, tables_dir: str, family: str = FAMILY) -> list[tuning.Candidate]:
    return [c for c in tuning.expand_grid(read_table(spark, tables_dir, "search_grid")) if c.family == family]


def _folded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(spark, tables_dir).withColumn("fold", key_fold("sample_id", FOLDS))


def cross_validation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, candidates = _folded_rows(spark, tables_dir), _candidates(spark, tables_dir)
    return spark.createDataFrame(
        tuning.fold_scores(rows, LABEL, FEATURES, FAMILY, candidates, "fold", FOLDS), tuning.SCORES
    )


def tuning_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = tuning.grid_table(spark, _candidates(spark, tables_dir))
    return tuning.summarise(spark, cross_validation_scores(spark, tables_dir), grid).drop("num_trees")


def tune(
    spark: SparkSession,
    tables_dir: str,
    candidates=None,
    model_dir: str | None = None,
) -> tuple[DataFrame, str, dict]:
    """Cross-validate every candidate, refit the best on all training rows,
    save it, and score the holdout rows with the saved model."""
    candidates = candidates if candidates is not None else _candidates(spark, tables_dir)
    model_dir = model_dir or new_work_dir(spark, "tuned_model")
    rows = _folded_rows(spark, tables_dir)
    results = tuning.tune(rows, LABEL, FEATURES, candidates, "fold", FOLDS, model_dir).drop("num_trees")
    best = results.where(F.col("rank") == 1).first()
    report = evaluate_model(models.load_model(model_dir), evaluation_rows(spark, tables_dir)).first()
    holdout = {"n_valid": int(report["n_valid"]), "weighted_f1": float(report["weighted_f1"])}
    return results, model_dir, {**holdout, "candidate_id": int(best["candidate_id"]), "cv_f1": float(best["mean_f1"])}


def best_candidate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, _, best = tune(spark, tables_dir)
    row = results.where(F.col("rank") == 1).select(
        "candidate_id", "max_depth", "max_iter", "step_size", F.col("mean_f1").alias("cv_f1"),
        F.lit(best["n_valid"]).cast("long").alias("n_valid"), F.lit(best["weighted_f1"]).alias("weighted_f1"),
    )
    return row


def tune_boosted_job(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Grid-search, refit and save the winner, and write one row per
    candidate: its parameters, cv_f1 (mean fold score), is_best, and for the
    winner only, valid_f1 -- the saved model's weighted F1 on holdout rows."""
    results, model_dir, best = tune(spark, tables_dir, model_dir=model_dir)
    is_best = F.col("rank") == 1
    table = results.select(
        "max_depth",
        "max_iter",
        "step_size",
        F.col("mean_f1").alias("cv_f1"),
        is_best.alias("is_best"),
        F.when(is_best, F.lit(best["weighted_f1"])).alias("valid_f1"),
    )
    output_dir = output_dir or new_work_dir(spark, "tuning_candidates")
    table.coalesce(1).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def tune_uploads_job(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Grid-search a random forest on the graded raw uploads, save the winner and
    write one row per candidate; the winner's holds its holdout weighted F1.

    Upload lines have no sample key, so a line's values decide its fold and
    repeated lines share one."""
    rows = ingest_lab_files_job(spark, tables_dir).where(F.col(LABEL).isNotNull())
    rows = rows.withColumn("fold", hashed_fold([*FEATURES, LABEL], FOLDS))
    candidates = tuning.combine("forest", {"max_depth": (3, 5, 7), "num_trees": (20, 50, 100)})
    model_dir = model_dir or new_work_dir(spark, "tuned_forest")
    results = tuning.tune(rows, LABEL, FEATURES, candidates, "fold", FOLDS, model_dir)
    report = evaluate_model(models.load_model(model_dir), evaluation_rows(spark, tables_dir)).first()
    is_best = F.col("rank") == 1
    output_dir = output_dir or new_work_dir(spark, "forest_candidates")
    results.select(
        "max_depth",
        "num_trees",
        F.lit(rows.count()).cast("long").alias("n_train"),
        F.lit(report["n_valid"]).cast("long").alias("n_valid"),
        F.col("mean_f1").alias("cv_f1"),
        is_best.alias("is_best"),
        F.when(is_best, F.lit(report["weighted_f1"])).alias("valid_f1"),
    ).coalesce(1).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


# DuckDB SQL stating the same candidate list; the test suite compares with it.
PARAMETER_GRID_SQL = """
WITH g AS (SELECT DISTINCT family, param, value FROM search_grid),
f AS (SELECT DISTINCT family FROM g),
c AS (
  SELECT f.family, md.value AS max_depth, mi.value AS max_iter, nt.value AS num_trees, ss.value AS step_size
  FROM f
  LEFT JOIN (SELECT family, value FROM g WHERE param = 'max_depth') md ON md.family = f.family
  LEFT JOIN (SELECT family, value FROM g WHERE param = 'max_iter') mi ON mi.family = f.family
  LEFT JOIN (SELECT family, value FROM g WHERE param = 'num_trees') nt ON nt.family = f.family
  LEFT JOIN (SELECT family, value FROM g WHERE param = 'step_size') ss ON ss.family = f.family
)
SELECT family,
       CAST(row_number() OVER (PARTITION BY family ORDER BY max_depth, max_iter, num_trees, step_size) AS INTEGER)
         AS candidate_id,
       CAST(max_depth AS INTEGER) AS max_depth, CAST(max_iter AS INTEGER) AS max_iter,
       CAST(num_trees AS INTEGER) AS num_trees, step_size
FROM c
"""
