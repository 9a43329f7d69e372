"""Ranks within groups that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_share(df: DataFrame, group: str, share: str, tie: str, name: str, steps: int = 4096) -> DataFrame:
    """Number each group's rows 1, 2, ... by ascending ``share`` (0 to 1), ties
    by ascending ``tie``.  The group, share and tie columns must not be null.

    The range of ``share`` is cut into equal steps.  Counts per group and step
    give the rank at which a step begins, so rows are sorted within one step
    only and a group holding most rows is still ranked by many tasks."""
    step, before = "__step", "__before"
    stepped = df.withColumn(step, F.floor(F.col(share) * steps))
    counts = stepped.groupBy(group, step).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, step, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(group, step).orderBy(share, tie))
    ranked = stepped.withColumn(name, within).join(starts, [group, step])
    return ranked.select(*df.columns, (F.col(name) + F.col(before)).alias(name))
