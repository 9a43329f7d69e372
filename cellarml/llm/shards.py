"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key; the highest score wins.  A
new shard therefore only takes the records it wins and moves no other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RUN = 5_000


def _score(key: Column, shard: int, weight: float) -> Column:
    """-weight / ln(u), u uniform in (0, 1): wins in proportion to the weight."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
    return F.struct((-weight / F.log(u)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that `key` falls to.  Records without a key share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = [_score(key, i, float(w)) for i, w in enumerate(weights)]
    return reduce(lambda a, b: F.greatest(a, b), scores)["shard"]


def assign_shards(
    records: DataFrame, key: str, text: str, weights: Sequence[float], added_weight: float = 1.0
) -> DataFrame:
    """One row per record: the key, its text's size and checksum, its shard, a
    gapless slot within the shard, and the shard it would have after one more
    shard of `added_weight` joined.

    size is the text's UTF-8 bytes plus 1; a null text has no bytes.  Repeated
    rows each get a slot.  Other columns of `records` are ignored.  An empty
    table gives no rows.

    Slots are numbered in short runs of a shard's records, each offset by the
    records in the runs before it, so no task sorts a whole shard.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    best = rendezvous_shard(F.col(key), weights)
    grown = rendezvous_shard(F.col(key), [*weights, added_weight])
    runs = max(1, records.count() // (ROWS_PER_RUN * len(weights)) + 1)
    placed = records.select(
        F.col(key).alias(key),
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        best.alias("shard"),
        grown.alias("grown_shard"),
    ).withColumn("_run", F.pmod(F.xxhash64(key, "text_crc32", F.lit(-1)), F.lit(runs)))
    placed = placed.checkpoint()
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_run")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_run").orderBy(key, "text_crc32", "size")
    return placed.join(offsets, ["shard", "_run"]).select(
        key,
        "size",
        "text_crc32",
        "shard",
        (F.col("_offset") + F.row_number().over(within) - 1).cast("long").alias("slot"),
        "grown_shard",
    )
