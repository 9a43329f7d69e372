"""Classification metrics as DataFrames.

Everything starts from confusion counts: a group-by on (group..., true,
predicted) that Spark partially aggregates on every task, so at most
groups x classes^2 rows are ever shuffled however large the scored table is.
The rest of the arithmetic runs on those few rows.

Support-weighted F1 over true classes:
    sum_c (support_c / N) * 2 * tp_c / (support_c + predicted_c)
A class that is never predicted contributes 0; a class that is only predicted
has weight 0; a null prediction is simply wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.columns import col_of


def confusion_counts(
    df: DataFrame, y: str, p: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Rows with a non-null true value, counted by (by..., y, p).  With
    ``weight``, rows are already counts and that column is summed."""
    keys = [col_of(c).alias(c) for c in by]
    n = F.sum(col_of(weight)) if weight else F.count(F.lit(1))
    return (
        df.where(col_of(y).isNotNull())
        .groupBy(*keys, col_of(y).alias("y"), col_of(p).alias("p"))
        .agg(n.cast("long").alias("n"))
    )


def _class_table(cc: DataFrame, by: Sequence[str]) -> DataFrame:
    """support, tp and predicted per (by..., class).  Each confusion count enters
    once for its true and once for its predicted class, so one pass suffices."""
    n, none = F.col("n"), F.lit(0).cast("long")
    hit = F.when(F.col("y") == F.col("p"), n).otherwise(none)
    true = F.struct(F.col("y").alias("c"), n.alias("support"), hit.alias("tp"), none.alias("predicted"))
    guess = F.struct(F.col("p").alias("c"), none.alias("support"), none.alias("tp"), n.alias("predicted"))
    return (
        cc.select(*by, F.inline(F.array(true, guess)))
        .where(F.col("c").isNotNull())
        .groupBy(*by, "c")
        .agg(*[F.sum(k).alias(k) for k in ("support", "tp", "predicted")])
    )


def weighted_f1(
    df: DataFrame, y: str, p: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """One row per group (one row overall without ``by``):
    n_rows, n_correct, accuracy, weighted_f1 over rows whose true value is set."""
    by = list(by)
    cc = confusion_counts(df, y, p, by, weight)
    per_class = _class_table(cc, by).withColumn(
        "f1", F.col("tp") * 2.0 / (F.col("support") + F.col("predicted"))
    )
    return per_class.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n_rows"),
        F.sum("tp").cast("long").alias("n_correct"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )


def weighted_f1_value(df: DataFrame, y: str, p: str) -> float:
    row = weighted_f1(df, y, p).first()
    return float(row["weighted_f1"]) if row is not None and row["weighted_f1"] is not None else 0.0


def per_class_metrics(df: DataFrame, y: str, p: str) -> DataFrame:
    """One row per class occurring as true or predicted value: support,
    predicted, tp, precision, recall and F1 (null where a divisor is 0)."""
    cc = confusion_counts(df, y, p)
    t = _class_table(cc, [])
    support, predicted, tp = (F.col(k) for k in ("support", "predicted", "tp"))
    return t.select(
        F.col("c").alias("class_value"),
        support.alias("support"),
        predicted.alias("predicted"),
        tp.alias("tp"),
        F.try_divide(tp.cast("double"), predicted).alias("precision"),
        F.try_divide(tp.cast("double"), support).alias("recall"),
        F.try_divide(tp * 2.0, support + predicted).alias("f1"),
    )
