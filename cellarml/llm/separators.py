"""Count the tokens of each document in flat token files.

A flat file is nothing but token ids of fixed width, documents after each other,
each closed by an end-of-document id; it has no index.  Blocks of a file are
searched for that id side by side.  Documents that cross blocks are stitched
by a prefix scan: each block learns where the last document before it ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 22


def write_token_files(tokens: DataFrame, path: str, separator: int, width: int) -> None:
    """Write the `ids` of each row (little-endian ids of `width` bytes) as flat
    files under `path`, each row followed by the separator id."""
    # The text writer copies a string's bytes as they are and then its line separator.
    end = separator.to_bytes(width, "little").decode("latin-1")
    rows = tokens.select(F.coalesce("ids", F.lit(b"")).cast("string").alias("value"))
    rows.write.option("lineSep", end).option("encoding", "ISO-8859-1").text(path)


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, size, at, data): the files under `path` in blocks, at their offset
    in bytes.  A file may have up to 2 GB, Spark's limit for one value."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))
    cut = lambda at: F.struct(at.alias("at"), F.substring(F.col("content"), at.cast("int") + 1, F.lit(block_bytes)).alias("data"))
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("size"), F.inline(F.transform(starts, cut))
    )


def document_token_counts(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """One row per document of each file: file, document (from 0), first_token
    (its place in the file), n_tokens without the separator, and closed, false
    for tokens at the end of a file that no separator follows.

    `blocks` holds (file, size, at, data) with offsets that are multiples of
    `width` bytes.  Empty documents count 0 tokens; empty files give no rows;
    an incomplete id at the end of a file is no token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, open_ = [], []
            for size, at, data in zip(*(batch[c] for c in ("size", "at", "data")), strict=True):
                size, at, data = size.as_py(), at.as_py(), data.as_buffer()
                ids = np.frombuffer(data, f"<u{width}", (len(data) if data else 0) // width)
                found = np.flatnonzero(ids == separator) + at // width
                rest = at + len(data) >= size and len(ids) > 0 and ids[-1] != separator
                ends.append(np.append(found, at // width + len(ids)) if rest else found)
                open_.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["at"], pa.array(ends, pa.list_(pa.int64())), pa.array(open_, pa.bool_())],
                names=["file", "at", "ends", "open"],
            )

    found = blocks.select("file", "size", "at", "data").mapInArrow(run, "file string, at long, ends array<long>, open boolean")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "ends",
        "open",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
    )
    each = stitched.select("*", F.posexplode("ends").alias("i", "end"))
    first = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return each.select(
        "file",
        (F.col("documents") + F.col("i")).alias("document"),
        first.alias("first_token"),
        (F.col("end") - first).alias("n_tokens"),
        (~F.col("open") | (F.col("i") < F.size("ends") - 1)).alias("closed"),
    )
