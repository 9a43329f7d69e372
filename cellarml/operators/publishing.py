"""Publish models so that readers never find half of one.

Every version of a model has a folder of its own.  A small record that names the folder is
written last, and readers load what the latest record names: until it is there they get the
version before.  Nothing is replaced or deleted, so a reader that just looked up a version can
still load it.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cellarml.operators import models

RECORD = "sequence long, published_at timestamp, folder string"


def _records(spark: SparkSession, root: str):
    return spark.read.schema(RECORD).json(f"{root}/published/*")


def live_folder(spark: SparkSession, root: str) -> str:
    """The folder of the live version: the latest published; of two published at once, the
    one that compares greater."""
    found = _records(spark, root).orderBy(F.desc("sequence"), F.desc("published_at"), F.desc("folder")).first()
    if found is None:
        raise ValueError(f"no model is published under {root}")
    return f"{root}/{found['folder']}"


def save_version(model: PipelineModel, root: str) -> str:
    """Save a model as a version that is not live yet; returns its folder."""
    return models.save_model(model, f"{root}/versions/{uuid.uuid4().hex}", overwrite=False)


def publish(spark: SparkSession, folder: str, root: str) -> None:
    """Make a version saved by :func:`save_version` the live one."""
    spark.createDataFrame([], RECORD).write.mode("ignore").json(f"{root}/published/begun")
    sequence = (_records(spark, root).agg(F.max("sequence")).first()[0] or 0) + 1
    record = spark.range(1).select(
        F.lit(sequence).cast("long").alias("sequence"),
        F.current_timestamp().alias("published_at"),
        F.lit(folder.removeprefix(f"{root}/")).alias("folder"),
    )
    record.coalesce(1).write.json(f"{root}/published/{uuid.uuid4().hex}")


def load_live(spark: SparkSession, root: str) -> PipelineModel:
    return models.load_model(live_folder(spark, root))
