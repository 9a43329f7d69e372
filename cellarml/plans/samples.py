"""Row sets of the wine-grading tables that every model query shares.

* training rows: every lab_samples row, repeats included, with all eleven
  features present (not null, not NaN) and the grade set;
* evaluation rows: the same rule on holdout_samples;
* scored samples: one row per distinct holdout sample with all features
  present (the grade may be missing);
* valid requests: one row per distinct scoring request with all features
  present.

Copies of a sample or request are identical rows, so keeping any one of them
per key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml.operators import models
from cellarml.sources.tables import FEATURES, LABEL, read_table


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.valid_rows(read_table(spark, tables_dir, "lab_samples"), FEATURES, LABEL)


def evaluation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.valid_rows(read_table(spark, tables_dir, "holdout_samples"), FEATURES, LABEL)


def scored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdout = models.valid_rows(read_table(spark, tables_dir, "holdout_samples"), FEATURES)
    return holdout.dropDuplicates(["sample_id"])


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_requests").dropDuplicates(["request_id"])


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.valid_rows(distinct_requests(spark, tables_dir), FEATURES)


def fit_family(spark: SparkSession, tables_dir: str, family: str, params=None):
    """Train one family with its fixed parameters on the training rows."""
    return models.train(training_rows(spark, tables_dir), LABEL, FEATURES, family, params)
