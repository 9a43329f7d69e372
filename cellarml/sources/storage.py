"""Where jobs put what they write when the caller names no folder.

On a cluster every executor must see the folder, so the default is a fresh
sub-folder of the session's ``spark.checkpoint.dir`` -- the shared folder the
cluster names for lineage checkpoints.  A job never picks a machine-local
temporary folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "no output folder given and spark.checkpoint.dir is unset; "
            "set it to a folder every executor can reach, or pass a path"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/cellarml/{name}-{uuid.uuid4().hex[:12]}"
