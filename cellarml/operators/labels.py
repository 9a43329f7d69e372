"""The label dictionary: class value -> class index.

Classes are numbered from 0 by descending row count, ties broken by the value
compared as text (so ``10`` precedes ``9``), which is the order MLlib's
``StringIndexer`` uses.  The dictionary is learned once from training rows and
then reused: scoring never refits it, so an index always means the same class.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import col_of

# A classifier with more classes than this is almost surely mis-specified
# (an id or a measurement used as label); the bound also keeps the dictionary
# small enough to ship to every task.
MAX_CLASSES = 10_000


def _class_counts(df: DataFrame, label: str) -> DataFrame:
    return (
        df.where(col_of(label).isNotNull())
        .groupBy(col_of(label).alias("class_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def label_dictionary(df: DataFrame, label: str) -> DataFrame:
    """One row per distinct non-null label value: class_value, class_index, n_rows.

    The counting is a partially aggregated group-by, so it is cheap even on a
    huge table with a heavily skewed label; the window then ranks at most a
    few thousand class rows.
    """
    order = Window.orderBy(F.col("n_rows").desc(), F.col("class_value").cast("string"))
    return _class_counts(df, label).withColumn("class_index", (F.row_number().over(order) - 1).cast("int")).select(
        "class_value", "class_index", "n_rows"
    )


def class_sizes(df: DataFrame, label: str) -> dict[str, int]:
    """Rows of each class, by its value as text, in index order.  A label with more
    than MAX_CLASSES values is refused before they are gathered."""
    text = F.col("class_value").cast("string")
    ordered = _class_counts(df, label).orderBy(F.col("n_rows").desc(), text)
    sizes = {r[0]: r[1] for r in ordered.select(text, "n_rows").limit(MAX_CLASSES + 1).collect()}
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"label column {label!r} has more than {MAX_CLASSES} classes")
    if not sizes:
        raise ValueError(f"no non-null value in label column {label!r}")
    return sizes


def fit_labels(df: DataFrame, label: str) -> list[str]:
    """Learn the dictionary from training rows; returns class values as text in
    index order."""
    return list(class_sizes(df, label))


def label_indexer(labels: list[str], label: str, output: str, on_invalid: str = "error") -> StringIndexerModel:
    """A fitted indexer for a known dictionary.  ``on_invalid='keep'`` maps
    null and unseen values to index ``len(labels)``; 'skip' drops them."""
    return StringIndexerModel.from_labels(labels, inputCol=label, outputCol=output, handleInvalid=on_invalid)


def encode_labels(df: DataFrame, labels: list[str], label: str, output: str = "class_index") -> DataFrame:
    """Append the dictionary index of the label; null when the label is null
    or was never seen in training.  Rows are never dropped or reordered."""
    tmp = f"__{output}_raw"
    indexed = label_indexer(labels, label, tmp, on_invalid="keep").transform(df)
    unseen = float(len(labels))
    return indexed.withColumn(
        output, F.when(F.col(tmp) != unseen, F.col(tmp).cast("int"))
    ).drop(tmp)
