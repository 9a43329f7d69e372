"""Data-quality reports over the delivered tables, run before training or
scoring: invalid values, double deliveries, type drift, corrections,
lateness and sketches of the labelled pool."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import feature_columns
from cellarml.operators import history, profiling
from cellarml.sources.tables import FEATURES, LABEL, read_table, table_path

LABELLED = ("lab_samples", "holdout_samples")
SCORED = ("lab_samples", "holdout_samples", "scoring_requests")

# Columns that are never features: the label, ids, text and codes.  Timestamp
# columns are excluded by type.
NON_FEATURES = (
    "quality",
    "sample_id",
    "winery_id",
    "request_id",
    "color",
    "lab_code",
    "channel",
    "client_ref",
    "analyst_note",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for name in SCORED:
        df = read_table(spark, tables_dir, name)
        label = LABEL if LABEL in df.columns else None
        frames.append(profiling.invalid_value_counts(df, name, FEATURES, label))
    return _union(frames)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = {"lab_samples": "sample_id", "holdout_samples": "sample_id", "scoring_requests": "request_id", "lab_files": "file_id"}
    return _union([profiling.repeat_counts(read_table(spark, tables_dir, t), t, k) for t, k in keys.items()])


def _as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table with the column types it was written with."""
    return spark.read.parquet(table_path(tables_dir, name))


def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's feature columns, chosen by exclusion in the table's own
    column order, with the position the name takes in a training vector."""
    training_order = feature_columns(
        _as_stored(spark, tables_dir, "lab_samples"), exclude=NON_FEATURES, numeric_only=True
    )
    rows = []
    for name in SCORED:
        df = _as_stored(spark, tables_dir, name)
        chosen = feature_columns(df, exclude=NON_FEATURES, numeric_only=True)
        for pos, col in enumerate(chosen, start=1):
            train_pos = training_order.index(col) + 1 if col in training_order else None
            rows.append((name, pos, col, df.schema[col].dataType.simpleString(), train_pos))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, source_type string, training_position int"
    )


def feature_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and feature: stored type, training type, count of fractional
    values, and whether training holds only integral values."""
    counts = _union(
        [profiling.fractional_counts(_as_stored(spark, tables_dir, t), t, FEATURES) for t in SCORED]
    )
    # Eleven features x three tables: the window sees a few dozen rows.
    per_feature = Window.partitionBy("column_name")
    training = F.col("table_name") == "lab_samples"
    return counts.select(
        "table_name",
        "column_name",
        "data_type",
        F.max(F.when(training, F.col("data_type"))).over(per_feature).alias("training_type"),
        "n_fractional",
        (F.max(F.when(training, F.col("n_fractional"))).over(per_feature) == 0).alias("integral_in_training"),
    )


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles(read_table(spark, tables_dir, "lab_samples"), FEATURES)


def approx_distinct_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_per_group(read_table(spark, tables_dir, "lab_samples"), "winery_id", "sample_id")


def approx_heavy_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers with a share of at least 4.5% of all rows; the sketch's
    support of 4% guarantees every producer above it is a candidate."""
    return profiling.heavy_hitters(read_table(spark, tables_dir, "lab_samples"), "winery_id", 0.045, 0.04)


def dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.distinct_deliveries(read_table(spark, tables_dir, "lab_samples"))


def corrected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = read_table(spark, tables_dir, "lab_samples").select("sample_id", "loaded_at", "quality")
    return history.corrected_keys(lab)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = history.distinct_deliveries(read_table(spark, tables_dir, "lab_samples"))
    return history.lateness_by_month(lab.select("sample_id", "measured_at", "loaded_at"))


# DuckDB SQL stating the same results over tables registered as views under
# their names; the test suite compares the queries with them.
def _invalid_sql(table: str, label: bool) -> str:
    cols = [*FEATURES, *([LABEL] if label else [])]
    parts = []
    for c in cols:
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c != LABEL and not (table == "holdout_samples" and "sulfur" in c) else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, {nan} AS n_nan FROM {table}"
        )
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    any_nan = " OR ".join(
        f"isnan({c})" for c in FEATURES if not (table == "holdout_samples" and "sulfur" in c)
    )
    parts.append(
        f"SELECT '{table}', '*', count(*), count(*) FILTER (WHERE {any_null}), "
        f"count(*) FILTER (WHERE coalesce({any_nan}, false)) FROM {table}"
    )
    return "\nUNION ALL\n".join(parts)


INVALID_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    [_invalid_sql("lab_samples", True), _invalid_sql("holdout_samples", True), _invalid_sql("scoring_requests", False)]
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated, "
    f"(SELECT count(DISTINCT {k}) FROM {t}) AS n_keys"
    for t, k in [
        ("lab_samples", "sample_id"),
        ("holdout_samples", "sample_id"),
        ("scoring_requests", "request_id"),
        ("lab_files", "file_id"),
    ]
)

DEDUPE_SAMPLES_SQL = "SELECT DISTINCT * FROM lab_samples"

CORRECTED_SAMPLES_SQL = """
WITH d AS (SELECT DISTINCT sample_id, loaded_at, quality FROM lab_samples),
k AS (SELECT sample_id, count(*) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM d GROUP BY sample_id HAVING count(*) > 1)
SELECT k.sample_id, k.n_loads, f.quality AS first_quality, l.quality AS last_quality,
       f.quality IS DISTINCT FROM l.quality AS quality_changed, k.first_loaded_at, k.last_loaded_at
FROM k
JOIN d f ON f.sample_id = k.sample_id AND f.loaded_at = k.first_loaded_at
JOIN d l ON l.sample_id = k.sample_id AND l.loaded_at = k.last_loaded_at
"""

LATE_ROW_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM lab_samples),
x AS (SELECT date_trunc('month', timezone('UTC', measured_at))::DATE AS month,
             (epoch_us(loaded_at) - epoch_us(measured_at)) / 1e6 AS delay FROM d)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE delay > 7 * 86400) AS n_late,
       max(delay) / 3600.0 AS max_delay_hours,
       count(*) FILTER (WHERE delay > 7 * 86400) / count(*) AS share_late
FROM x GROUP BY month
"""

FEATURE_TYPE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"'{'int' if t == 'holdout_samples' and 'sulfur' in c else 'double'}' AS data_type, 'double' AS training_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} <> floor({c})) AS n_fractional, "
    f"(SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} <> floor({c})) = 0 FROM lab_samples) "
    f"AS integral_in_training FROM {t}"
    for t in SCORED
    for c in FEATURES
)


def feature_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and feature, the mean and standard deviation of present
    values and the shift of the mean from training in training standard
    deviations: a drift signal for scoring inputs that needs no labels."""
    stats = _union([profiling.feature_moments(read_table(spark, tables_dir, t), t, FEATURES) for t in SCORED])
    # Three tables x eleven features reach this window.
    per_feature = Window.partitionBy("column_name")
    training = F.col("table_name") == "lab_samples"
    train_mean = F.max(F.when(training, F.col("mean"))).over(per_feature)
    train_std = F.max(F.when(training, F.col("stddev"))).over(per_feature)
    return stats.withColumn("mean_shift", F.try_divide(F.col("mean") - train_mean, train_std))
