"""Delivery history of keyed rows: double deliveries, corrections, lateness.

A sample's results may be delivered more than once.  Rows equal in
(sample_id, loaded_at) are copies of one delivery; a later loaded_at is a
correction.  These operators keep each delivery once and reduce per key with
aggregates that Spark combines on every task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.time import seconds_between, utc_month


def distinct_deliveries(df: DataFrame, key: str = "sample_id", version: str = "loaded_at") -> DataFrame:
    """One row per (key, version); copies of a delivery are identical, so
    whichever copy survives is exact."""
    return df.dropDuplicates([key, version])


def latest_per_key(
    df: DataFrame, key: str = "sample_id", version: str = "loaded_at", count_as: str | None = "n_loads"
) -> DataFrame:
    """Each key's row with the greatest version, plus the number of distinct
    versions.  A max over a struct led by the version is a partial aggregate,
    so even a key with a huge number of deliveries is reduced on every task
    before the shuffle, and arrival order can never let an older version win."""
    others = [c for c in df.columns if c not in (key, version)]
    agg = [F.max(F.struct(version, *others)).alias("__latest")]
    if count_as:
        agg.append(F.count_distinct(version).alias(count_as))
    reduced = df.groupBy(key).agg(*agg)
    cols = [F.col(key), *[F.col(f"__latest.{c}").alias(c) for c in [version, *others]]]
    if count_as:
        cols.append(F.col(count_as))
    out = reduced.select(*cols)
    return out.select(*df.columns, *([count_as] if count_as else []))


def corrected_keys(df: DataFrame, key: str = "sample_id", version: str = "loaded_at", value: str = "quality") -> DataFrame:
    """Keys delivered with more than one distinct version, with the value on
    the first and the last delivery and whether it changed (null-safe)."""
    reduced = df.groupBy(key).agg(
        F.count_distinct(version).alias("n_loads"),
        F.min(F.struct(version, value)).alias("__first"),
        F.max(F.struct(version, value)).alias("__last"),
    )
    first_value = F.col(f"__first.{value}")
    last_value = F.col(f"__last.{value}")
    return reduced.where(F.col("n_loads") > 1).select(
        key,
        "n_loads",
        first_value.alias(f"first_{value}"),
        last_value.alias(f"last_{value}"),
        (~first_value.eqNullSafe(last_value)).alias(f"{value}_changed"),
        F.col(f"__first.{version}").alias(f"first_{version}"),
        F.col(f"__last.{version}").alias(f"last_{version}"),
    )


def lateness_by_month(
    df: DataFrame, event: str = "measured_at", arrival: str = "loaded_at", late_after_days: float = 7.0
) -> DataFrame:
    """Per UTC month of the event time: rows, rows arriving more than
    ``late_after_days`` after the event, the largest delay in hours and the
    late share."""
    delay = seconds_between(F.col(event), F.col(arrival))
    limit = late_after_days * 86_400.0
    return (
        df.groupBy(utc_month(F.col(event)).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > limit).alias("n_late"),
            (F.max(delay) / 3600.0).alias("max_delay_hours"),
        )
        .withColumn("share_late", F.col("n_late") / F.col("n_rows"))
    )
