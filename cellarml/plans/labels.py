"""Label dictionaries, label encoding and cross-validation folds as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.functions.folds import hashed_fold, key_fold
from cellarml.operators.labels import encode_labels, fit_labels, label_dictionary
from cellarml.plans.samples import evaluation_rows, training_rows
from cellarml.sources.tables import FEATURES, LABEL, read_table

FOLDS = 3


def training_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training grade's index: by descending count, ties by text order."""
    return label_dictionary(training_rows(spark, tables_dir), LABEL).select(
        "class_value", "class_index", F.col("n_rows").cast("long")
    )


def holdout_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holdout row with the training dictionary's index of its grade
    (null when the grade is null or unseen); the holdout never refits it."""
    labels = fit_labels(training_rows(spark, tables_dir), LABEL)
    holdout = read_table(spark, tables_dir, "holdout_samples").select("sample_id", LABEL)
    encoded = encode_labels(holdout, labels, LABEL, "class_index")
    return encoded.withColumn("seen", F.col("class_index").isNotNull())


def label_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts, shares and dictionary indices side by side for training
    and holdout rows; ``mismatched`` marks a class whose index would change if
    the dictionary were refitted on the holdout set."""

    def side(df: DataFrame, suffix: str) -> DataFrame:
        d = label_dictionary(df, LABEL)
        return d.select(
            F.col("class_value").alias(LABEL),
            F.col("n_rows").alias(f"n_{suffix}"),
            F.col("class_index").alias(f"index_{suffix}"),
        )

    train = side(training_rows(spark, tables_dir), "train")
    valid = side(evaluation_rows(spark, tables_dir), "valid")
    both = train.join(valid, LABEL, "full_outer")
    # Totals over the class rows only: at most a few classes per side.
    everything = Window.partitionBy(F.lit(1))
    n_train = F.coalesce(F.col("n_train"), F.lit(0)).cast("long")
    n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("long")
    return both.select(
        LABEL,
        n_train.alias("n_train"),
        n_valid.alias("n_valid"),
        "index_train",
        "index_valid",
        (n_train / F.sum(n_train).over(everything)).alias("share_train"),
        (n_valid / F.sum(n_valid).over(everything)).alias("share_valid"),
        F.coalesce(F.col("index_train") != F.col("index_valid"), F.lit(False)).alias("mismatched"),
    )


def embedding_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary of the ten-class embeddings label (ties by text order)."""
    emb = read_table(spark, tables_dir, "embeddings")
    return label_dictionary(emb, "label").select(
        F.col("class_value").alias("label"), "class_index", F.col("n_rows").cast("long")
    )


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows in folds by sample_id mod 3, with each fold's contents."""
    rows = training_rows(spark, tables_dir).withColumn("fold", key_fold("sample_id", FOLDS))
    return rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(LABEL).cast("int").alias("n_classes"),
    )


def fold_class_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each grade per fold, zeros included, and whether the other two
    folds (the fold's training side) hold that grade at all."""
    rows = training_rows(spark, tables_dir).withColumn("fold", key_fold("sample_id", FOLDS))
    counts = rows.groupBy(LABEL).agg(
        *[F.count_if(F.col("fold") == f).alias(f"f{f}") for f in range(FOLDS)]
    )
    per_fold = counts.select(
        LABEL,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("fold"), F.col(f"f{f}").alias("n_rows"),
                             sum(F.col(f"f{g}") for g in range(FOLDS) if g != f).alias("n_train_side"))
                    for f in range(FOLDS)
                ]
            )
        ).alias("c"),
    )
    return per_fold.select(
        F.col("c.fold").cast("int").alias("fold"),
        LABEL,
        F.col("c.n_rows").cast("long").alias("n_rows"),
        F.col("c.n_train_side").cast("long").alias("n_train_side"),
        (F.col("c.n_train_side") == 0).alias("missing"),
    )


def hashed_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds for keyless rows from a hash of the features and grade, so
    identical rows share a fold on every run and partitioning."""
    cols = [*FEATURES, LABEL]
    rows = read_table(spark, tables_dir, "holdout_samples").withColumn("fold", hashed_fold(cols, FOLDS))
    distinct_tuples = rows.groupBy("fold", *cols).agg(F.count(F.lit(1)).alias("n"))
    return distinct_tuples.groupBy("fold").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def train_validation_split(spark: SparkSession, tables_dir: str, modulus: int = 5) -> DataFrame:
    """Split the labelled pool by a stable key rule (sample_id mod ``modulus``
    = 0 is 'valid', the rest 'train'), so every load and repeat of a sample
    lands on one side whatever the partitioning, and report rows and
    distinct samples per side and grade (a null grade is its own group)."""
    rows = read_table(spark, tables_dir, "lab_samples")
    split = F.when(F.pmod(F.col("sample_id"), F.lit(modulus)) == 0, "valid").otherwise("train")
    return rows.groupBy(split.alias("split"), LABEL).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample_id").alias("n_samples")
    )


def unseen_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows (repeats kept) whose grade a model trained on the pool
    cannot encode: the grade is null, or never occurs in training rows."""
    labels = fit_labels(training_rows(spark, tables_dir), LABEL)
    holdout = read_table(spark, tables_dir, "holdout_samples").select("sample_id", LABEL)
    encoded = encode_labels(holdout, labels, LABEL, "__index")
    reason = F.when(F.col(LABEL).isNull(), "null_label").otherwise("unseen_label")
    return encoded.where(F.col("__index").isNull()).select("sample_id", LABEL, reason.alias("reason"))


# DuckDB SQL stating the same results over tables registered as views under
# their names; the test suite compares the queries with them.
_VALID_ROWS_SQL = """
SELECT * FROM {table}
WHERE quality IS NOT NULL
  AND fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity)
  AND volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity)
  AND citric_acid IS NOT NULL AND NOT isnan(citric_acid)
  AND residual_sugar IS NOT NULL AND NOT isnan(residual_sugar)
  AND chlorides IS NOT NULL AND NOT isnan(chlorides)
  AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide)
  AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide)
  AND density IS NOT NULL AND NOT isnan(density)
  AND ph IS NOT NULL AND NOT isnan(ph)
  AND sulphates IS NOT NULL AND NOT isnan(sulphates)
  AND alcohol IS NOT NULL AND NOT isnan(alcohol)
"""
VALID_TRAINING_ROWS_SQL = _VALID_ROWS_SQL.format(table="lab_samples")
VALID_HOLDOUT_ROWS_SQL = _VALID_ROWS_SQL.format(table="holdout_samples")

TRAINING_LABEL_DICTIONARY_SQL = f"""
WITH t AS ({VALID_TRAINING_ROWS_SQL})
SELECT quality AS class_value,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(quality AS VARCHAR)) - 1 AS INTEGER) AS class_index,
       count(*) AS n_rows
FROM t GROUP BY quality
"""

HOLDOUT_LABEL_ENCODING_SQL = f"""
WITH d AS ({TRAINING_LABEL_DICTIONARY_SQL})
SELECT h.sample_id, h.quality, d.class_index, d.class_index IS NOT NULL AS seen
FROM holdout_samples h LEFT JOIN d ON h.quality = d.class_value
"""

EMBEDDING_LABEL_DICTIONARY_SQL = """
SELECT label,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS class_index,
       count(*) AS n_rows
FROM embeddings WHERE label IS NOT NULL GROUP BY label
"""

FOLD_ASSIGNMENT_SQL = f"""
WITH t AS ({VALID_TRAINING_ROWS_SQL})
SELECT CAST(sample_id % 3 AS INTEGER) AS fold, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
       CAST(count(DISTINCT quality) AS INTEGER) AS n_classes
FROM t GROUP BY 1
"""

FOLD_CLASS_COVERAGE_SQL = f"""
WITH t AS ({VALID_TRAINING_ROWS_SQL}),
folds AS (SELECT * FROM (VALUES (0), (1), (2)) v(fold)),
classes AS (SELECT DISTINCT quality FROM t),
counts AS (SELECT CAST(sample_id % 3 AS INTEGER) AS fold, quality, count(*) AS n FROM t GROUP BY 1, 2)
SELECT f.fold, c.quality,
       coalesce(sum(n) FILTER (WHERE k.fold = f.fold), 0) AS n_rows,
       coalesce(sum(n) FILTER (WHERE k.fold <> f.fold), 0) AS n_train_side,
       coalesce(sum(n) FILTER (WHERE k.fold <> f.fold), 0) = 0 AS missing
FROM folds f CROSS JOIN classes c LEFT JOIN counts k ON k.quality = c.quality
GROUP BY f.fold, c.quality
"""

UNSEEN_LABEL_ROWS_SQL = f"""
WITH d AS ({TRAINING_LABEL_DICTIONARY_SQL})
SELECT h.sample_id, h.quality, CASE WHEN h.quality IS NULL THEN 'null_label' ELSE 'unseen_label' END AS reason
FROM holdout_samples h LEFT JOIN d ON h.quality = d.class_value
WHERE d.class_index IS NULL
"""

TRAIN_VALIDATION_SPLIT_SQL = """
SELECT CASE WHEN sample_id % 5 = 0 THEN 'valid' ELSE 'train' END AS split, quality,
       count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples
FROM lab_samples GROUP BY 1, 2
"""

LABEL_SHIFT_REPORT_SQL = f"""
WITH t AS ({VALID_TRAINING_ROWS_SQL}), v AS ({VALID_HOLDOUT_ROWS_SQL}),
dt AS (SELECT quality, count(*) AS n,
              row_number() OVER (ORDER BY count(*) DESC, CAST(quality AS VARCHAR)) - 1 AS idx
       FROM t GROUP BY quality),
dv AS (SELECT quality, count(*) AS n,
              row_number() OVER (ORDER BY count(*) DESC, CAST(quality AS VARCHAR)) - 1 AS idx
       FROM v GROUP BY quality)
SELECT coalesce(dt.quality, dv.quality) AS quality,
       coalesce(dt.n, 0) AS n_train, coalesce(dv.n, 0) AS n_valid,
       CAST(dt.idx AS INTEGER) AS index_train, CAST(dv.idx AS INTEGER) AS index_valid,
       coalesce(dt.n, 0) / (SELECT count(*) FROM t) AS share_train,
       coalesce(dv.n, 0) / (SELECT count(*) FROM v) AS share_valid,
       coalesce(dt.idx <> dv.idx, false) AS mismatched
FROM dt FULL OUTER JOIN dv ON dt.quality = dv.quality
"""
