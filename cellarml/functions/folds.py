"""Deterministic cross-validation fold assignment.

Random folds depend on partitioning; these do not.  With an integer key the
fold is the key modulo k, so every load of a sample shares a fold.  Without a
key, the fold is a hash of the row's values, so identical rows share a fold and
reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarml.functions.columns import col_of


def key_fold(key: str, k: int = 3) -> Column:
    return F.pmod(col_of(key), F.lit(k)).cast("int")


def hashed_fold(columns: Sequence[str], k: int = 3) -> Column:
    """Fold from a 64-bit hash of the values, each read as double.

    Null and NaN hash to fixed values and -0.0 is folded into 0.0, so rows
    that are equal (null-safe, NaN-equal) always share a fold."""
    parts = []
    for name in columns:
        c = col_of(name).cast("double")
        parts.append(F.when(c == 0.0, F.lit(0.0)).otherwise(c))
    return F.pmod(F.xxhash64(*parts), F.lit(k)).cast("int")
