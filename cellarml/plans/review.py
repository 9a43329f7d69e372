"""Reports on how far a model's grades can be trusted: grades worth rechecking,
calibration of the stated probabilities, and quality had the model been
retrained every quarter."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.folds import key_fold
from cellarml.functions.time import utc_date
from cellarml.operators import metrics, models
from cellarml.operators.history import latest_per_key
from cellarml.operators.ranking import rank_by_share
from cellarml.plans.samples import evaluation_rows, fit_family
from cellarml.sources.storage import new_work_dir
from cellarml.sources.tables import FEATURES, LABEL, read_table

PREDICTED = "predicted_quality"
FOLDS = 3
BINS = 10


def _stated_probability(labels: list[str], scores: str, value: str):
    """The probability given to a row's own class; 0 for a class the model lacks."""
    position = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(value).cast("string"))
    return F.when(position > 0, F.get(F.col(scores), (position - 1).cast("int"))).otherwise(0.0)


def grade_review_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rank graded samples by how unlikely a logistic model that never saw them
    finds their recorded grade, so that a lab can recheck the first ones.

    Each sample counts with its latest load and is scored by a model trained on
    the other two folds of samples."""
    work_dir = work_dir or new_work_dir(spark, "grade_review")
    lab = read_table(spark, tables_dir, "lab_samples").select("sample_id", "loaded_at", LABEL, *FEATURES)
    latest = models.valid_rows(latest_per_key(lab, count_as=None), FEATURES, LABEL)
    latest.withColumn("fold", key_fold("sample_id", FOLDS)).write.parquet(f"{work_dir}/samples")
    samples = spark.read.parquet(f"{work_dir}/samples")

    def score_fold(fold: int) -> DataFrame:
        model = models.train(samples.where(F.col("fold") != fold), LABEL, FEATURES, "logistic")
        scored = models.score(model, samples.where(F.col("fold") == fold), prediction=PREDICTED, scores="scores")
        stated = _stated_probability(models.describe(model).labels, "scores", LABEL)
        return scored.select("sample_id", LABEL, PREDICTED, stated.alias("grade_probability"))

    found = [r[0] for r in samples.select("fold").distinct().collect()]
    if len(found) == 1:
        raise ValueError("all graded samples fall into one fold, so no model can be trained without them")
    scores = [score_fold(f) for f in sorted(found)] or [
        spark.createDataFrame([], f"sample_id long, {LABEL} int, {PREDICTED} int, grade_probability double")
    ]
    reduce(DataFrame.union, scores).write.parquet(f"{work_dir}/scores")
    written = spark.read.parquet(f"{work_dir}/scores")
    ranked = rank_by_share(written, LABEL, "grade_probability", "sample_id", "review_rank")
    return ranked.withColumn("review_rank", F.col("review_rank").cast("long"))


def calibration(df: DataFrame, confidence: str, right: str, bins: int = BINS) -> DataFrame:
    """Per equal-width bin of confidence that holds rows: their number, mean
    confidence and the share that was right.  A bin includes its lower bound;
    the last one also includes 1."""
    # Comparing with each bound places values next to a bound exactly.
    bin_of = sum((F.when(F.col(confidence) >= b / bins, 1).otherwise(0) for b in range(1, bins)), F.lit(0))
    return df.groupBy(bin_of.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(confidence).alias("mean_confidence"),
        F.avg(F.col(right).cast("double")).alias("accuracy"),
    )


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the logistic model is right on holdout samples, by how sure it is."""
    model = fit_family(spark, tables_dir, "logistic")
    samples = evaluation_rows(spark, tables_dir).dropDuplicates(["sample_id"])
    scored = models.score(model, samples, prediction=PREDICTED, scores="scores").select(
        F.array_max("scores").alias("confidence"), (F.col(PREDICTED) == F.col(LABEL)).alias("right")
    )
    return calibration(scored, "confidence", "right")


def walk_forward_job(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Per UTC quarter: weighted F1 on the samples measured in it of a logistic
    model trained on what had been loaded before it began.

    Training uses each sample's latest load of that time, validation its latest
    load overall.  ``parallelism`` quarters are fitted side by side."""
    lab = read_table(spark, tables_dir, "lab_samples").select(
        "sample_id", "measured_at", "loaded_at", LABEL, *FEATURES
    )
    quarter = F.trunc(utc_date(F.col("measured_at")), "quarter")
    latest = models.valid_rows(latest_per_key(lab, count_as=None), FEATURES, LABEL).withColumn("quarter", quarter)
    latest = latest.where(F.col("quarter").isNotNull()).persist()

    def run(task):
        start, n_valid = task
        first_instant = datetime(start.year, start.month, 1, tzinfo=timezone.utc)
        known = latest_per_key(lab.where(F.col("loaded_at") < F.lit(first_instant)), count_as=None)
        train = models.valid_rows(known, FEATURES, LABEL).persist()
        try:
            n_train = train.count()
            if n_train == 0:
                return start, 0, n_valid, None
            model = models.train(train, LABEL, FEATURES, "logistic")
        finally:
            train.unpersist()
        scored = models.score(model, latest.where(F.col("quarter") == F.lit(start)), prediction=PREDICTED)
        return start, n_train, n_valid, metrics.weighted_f1_value(scored, LABEL, PREDICTED)

    try:
        # One row per calendar quarter.
        quarters = [(r["quarter"], r["count"]) for r in latest.groupBy("quarter").count().collect()]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(run, sorted(quarters)))
    finally:
        latest.unpersist()
    return spark.createDataFrame(rows, "quarter date, n_train long, n_valid long, weighted_f1 double")
