"""Table profiling: invalid values, exact repeats, type drift and sketches.

Every report is one scan with aggregate expressions (or a group-by that Spark
partially aggregates on each task), so a heavily skewed key never lands whole
in one task, and only the small report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.columns import col_of, is_missing

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def invalid_value_counts(df: DataFrame, table_name: str, features: Sequence[str], label: str | None) -> DataFrame:
    """Nulls and NaNs per feature and label column, plus a '*' row counting
    rows with any feature or the label null, and rows with any feature NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = [c for c in [*features, label] if c and c in types]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(col_of(c).isNull()).alias(f"null::{c}"))
        nan = F.count_if(F.isnan(col_of(c))) if _is_floating(types[c]) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"nan::{c}"))
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | col_of(c).isNull()
    any_nan = F.lit(False)
    for c in features:
        if c in types and _is_floating(types[c]):
            any_nan = any_nan | F.isnan(col_of(c))
    aggs.append(F.count_if(any_null).alias("null::*"))
    aggs.append(F.count_if(any_nan).alias("nan::*"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`null::{c}`").alias("n_null"), F.col(f"`nan::{c}`").alias("n_nan"))
        for c in [*columns, "*"]
    ]
    return wide.select(F.col("n_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("n_rows"),
        F.col("e.n_null").cast("long").alias("n_null"),
        F.col("e.n_nan").cast("long").alias("n_nan"),
    )


def repeat_counts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """n_rows, n_distinct (whole-row distinct; null equals null, NaN equals
    NaN), n_repeated and n_keys (distinct values of ``key``), in one row.

    Distinct rows are found by grouping on every column, which spreads even a
    hot key's rows over many tasks; the second group-by is partially
    aggregated, so a key holding a large share of rows stays cheap.
    """
    per_row = df.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(col_of(key).alias("__key")).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.count(F.col("__key")).alias("__non_null_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        F.col("__non_null_keys").cast("long").alias("n_keys"),
    )


def fractional_counts(df: DataFrame, table_name: str, features: Sequence[str]) -> DataFrame:
    """Per feature: the column's type name and how many present values have a
    non-zero fractional part."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in features:
        v = col_of(c).cast("double")
        aggs.append(F.count_if(~is_missing(v) & (v != F.floor(v))).alias(c))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c].simpleString()).alias("data_type"),
            F.col(f"`{c}`").cast("long").alias("n_fractional"),
        )
        for c in features
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.data_type", "e.n_fractional"
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], quantiles=QUANTILES, accuracy: int = 20_000) -> DataFrame:
    """Percentiles of each column over its non-null, non-NaN values in one
    pass.  ``percentile_approx`` keeps a mergeable summary per task whose rank
    error is at most n / accuracy; every returned value is an actual value."""
    qs = list(quantiles)
    aggs = []
    for c in columns:
        v = col_of(c).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), qs, accuracy).alias(c))
    wide = df.agg(*aggs)
    entries = []
    for c in columns:
        for i, q in enumerate(qs):
            entries.append(
                F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"`{c}`")[i].alias("value"))
            )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.q", "e.value")


def approx_distinct_per_group(
    df: DataFrame, group: str, item: str, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """Rows and estimated distinct ``item`` values per ``group``.

    A HyperLogLog++ sketch per group (relative standard deviation ``rsd``)
    gives the estimate without shuffling every (group, item) pair.  Groups
    whose estimate is small are recounted exactly; those groups hold few
    distinct items by construction, so the exact pass stays small.
    """
    est = df.groupBy(col_of(group).alias(group)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(col_of(item), rsd).alias("estimate")
    )
    # Generous margin: a group with fewer than exact_below items is never
    # estimated above this threshold at the chosen accuracy.
    threshold = int(exact_below * 2)
    small = est.where(F.col("estimate") < threshold).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .groupBy(col_of(group).alias(group))
        .agg(F.count_distinct(col_of(item)).alias("exact"))
    )
    return est.join(exact, group, "left").select(
        group, "n_rows", F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("n_samples")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float, support: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their share.

    Candidates come from Spark's one-pass frequent-items sketch, whose memory
    per task is bounded by 1/support entries; the candidates (at most
    1/support values) are then counted exactly in one more pass, so the
    reported share is exact and no candidate list grows with the data."""
    candidates_row = df.select(col_of(column)).freqItems([column], support).first()
    candidates = [v for v in (candidates_row[0] if candidates_row else []) if v is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} {df.schema[column].dataType.simpleString()}, est_share double")
    bucket = F.when(col_of(column).isin(candidates), col_of(column))
    counts = df.groupBy(bucket.alias(column)).agg(F.count(F.lit(1)).alias("n"))
    # At most len(candidates) + 1 bucket rows reach this window.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    shares = counts.select(column, (F.col("n") / total).alias("est_share"))
    return shares.where(F.col(column).isNotNull() & (F.col("est_share") >= min_share))


def feature_moments(df: DataFrame, table_name: str, features: Sequence[str]) -> DataFrame:
    """Count, mean and standard deviation of each feature's present (not null,
    not NaN) values, in one scan."""
    aggs = []
    for c in features:
        v = col_of(c).cast("double")
        present = F.when(~is_missing(v), v)
        aggs += [F.count(present).alias(f"n::{c}"), F.avg(present).alias(f"mean::{c}"), F.stddev(present).alias(f"sd::{c}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`n::{c}`").alias("n_values"),
            F.col(f"`mean::{c}`").alias("mean"),
            F.col(f"`sd::{c}`").alias("stddev"),
        )
        for c in features
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.n_values", "e.mean", "e.stddev"
    )
