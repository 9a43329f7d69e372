"""Shared steps of the vector searches: valid vectors, blocks and final ranks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(x: Column) -> Column:
    """Neither NaN nor infinite."""
    return ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))


def valid_vectors(table: DataFrame, valid, vector: Column | str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose id and vector are not null and whose
    components all satisfy `valid`.  An id that repeats counts once, with the
    smallest of its vectors."""
    rows = table.select("vec_id", (F.col(vector) if isinstance(vector, str) else vector).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & valid(x))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound).groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )


def block_count(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def block_of(key: str, blocks: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(blocks)).cast("int")


def every_block(blocks: int) -> Column:
    """One row per block, so that a row can meet each block of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def matrix(vectors: pa.ChunkedArray, dtype, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    width = max(width, int(lengths.max()) if len(lengths) else 0)
    out = np.zeros((len(lists), width), dtype)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
