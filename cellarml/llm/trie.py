"""Prefix tries of conversations: which openings do conversations share, and how
many words would be processed once instead of many times if they shared them?

Every prefix of a conversation gets a digest.  A count-min sketch of all digests
never counts too few, so a prefix it counts once belongs to one conversation only:
such tails become nodes where they are.  Only prefixes that may be shared are
shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.mixture import word_count
from cellarml.llm.ordered import look_up, running_sums
from cellarml.llm.tokens import mix

WIDEST = 1 << 25  # counters in each of the sketch's two rows, one byte each
CHUNK = 1 << 16
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd; they tell the order of turns
NODE = ["depth", "high", "low"]


@dataclass
class PrefixTrie:
    """`nodes`: conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, and the prefix's digest (high, low).

    `ends`: depth, high, low and conv_id of every conversation's last node, with
    `alone` where it is known to be the only member.

    A node's last turn is turn number `depth` of conversation `conv_id`.
    """

    nodes: DataFrame
    ends: DataFrame


def _places(digests: np.ndarray, width: int) -> np.ndarray:
    """The two counters of each digest."""
    own = digests.view(np.uint64)
    rows = [mix(own + np.uint64(_BASES[i])) & np.uint64(width - 1) for i in (0, 1)]
    return np.stack([rows[0], rows[1] + np.uint64(width)]).astype(np.int64)


def count_prefixes(digests: DataFrame, width: int) -> Broadcast:
    """A count-min sketch of the long column of `digests`, for all tasks: two rows
    of `width` (a power of two) counters that stop at 2."""
    chunk = min(CHUNK, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for row in _places(batch.column(0).to_numpy(), width):
                at, n = np.unique(row, return_counts=True)
                sketch[at] = np.minimum(2, sketch[at] + n)
        parts = sketch.reshape(-1, chunk)
        used = np.flatnonzero(parts.any(1))
        for a in range(0, len(used), 64):
            some = used[a : a + 64]
            counts = pa.array([parts[i].tobytes() for i in some], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(some), counts], names=["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chunk, np.uint8)
        for batch in parts:
            for counts in batch["counts"]:
                total = np.minimum(2, total + np.frombuffer(counts.as_buffer(), np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], names=["chunk", "counts"])

    parts = digests.mapInArrow(count, "chunk long, counts binary")
    sketch = np.zeros((2 * width // chunk, chunk), np.uint8)
    for row in parts.groupBy("chunk").applyInArrow(add, "chunk long, counts binary").toLocalIterator():
        sketch[row["chunk"]] = np.frombuffer(row["counts"], np.uint8)
    return digests.sparkSession.sparkContext.broadcast(sketch.ravel())


def _mark_alone(prefixes: DataFrame, sketch: Broadcast) -> DataFrame:
    """Add `alone` and `under_alone`: the prefix, or the one before its last turn,
    is proven to belong to one conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        for batch in batches:
            alone, under = (
                counts[_places(batch[c].to_numpy(), len(counts) // 2)].min(0) == 1 if batch.num_rows else np.zeros(0, bool)
                for c in ("high", "high_before")
            )
            under &= batch["depth"].to_numpy() > 1  # the root belongs to all
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(under)], names=names)

    names = [*prefixes.columns, "alone", "under_alone"]
    schema = prefixes.select("*").schema.add("alone", "boolean").add("under_alone", "boolean")
    return prefixes.mapInArrow(run, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, widest: int = WIDEST) -> PrefixTrie:
    """The trie of all conversations in `turns` (conv_id, turn, role, text).

    Turns follow their number, null first; turns of equal number follow a hash of their
    content.  A null role or text counts as empty.  Rows without a conv_id
    are left out, repeated rows are turns of their own, and other columns are
    ignored.  `conversations` (conv_id) may name ones without turns, which are members
    of the root only.  No conversation at all gives no nodes.

    saved_tokens sums over a node's subtree the words of each node's turn times its
    other members.  `widest` bounds the sketch, two bytes per unit; a
    table with far more prefixes is grouped exactly in larger part.

    No subtree is walked: the smallest conversation of a node speaks for it.  Each
    conversation is the smallest from some depth on, so the words before that depth
    are what it saves, and its last turn is a leaf of all its prefixes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), role, text).alias("two"),
        word_count(text).alias("words"),
    )
    sums = {"high": ("one", _BASES[0]), "low": ("two", _BASES[1]), "said": ("words", 1)}
    order = [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")]
    read = running_sums(hashed, "conv_id", order, sums)
    prefixes = read.select(
        "conv_id", (F.col("place") + 1).alias("depth"), "high", "low", "said", "high_before", "low_before", "said_before", "last"
    ).checkpoint()

    width = 1 << int(np.clip(int(4 * prefixes.count()).bit_length(), 10, int(widest).bit_length() - 1))
    marked = _mark_alone(prefixes, count_prefixes(prefixes.select("high"), width)).checkpoint()
    ids = marked.where("last").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    ids = ids.checkpoint()
    n_all, least = ids.agg(F.count("*"), F.min("conv_id")).first()

    shared, alone = marked.where("not alone"), marked.where("alone")
    grouped = shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"),
        *[F.min(c).alias(c) for c in ("high_before", "low_before", "said_before")],
    ).checkpoint()
    # From which depth on is each conversation the smallest one?
    no_parent = [F.lit(None).cast("long").alias(c) for c in ("high_before", "low_before")]
    start = ["conv_id", "depth", "said_before", "high_before", "low_before"]
    starts = (
        grouped.select(*start, (F.col("n_ends") == F.col("n_convs")).alias("leaf"))
        .union(alone.where("not under_alone").select(*start, F.lit(True)))
        .union(shared.where("last").select("conv_id", F.col("depth") + 1, "said", *no_parent, F.lit(False)))
        .groupBy("conv_id")
        .agg(F.min(F.struct(*start[1:])).alias("own"), F.max("leaf").cast("long").alias("leaf"))
        .select("conv_id", "leaf", F.col("own.depth").alias("from_depth"), F.col("own.said_before").alias("saved"),
                F.col("own.high_before").alias("high"), F.col("own.low_before").alias("low"))
        .withColumn("depth", F.col("from_depth") - 1)
    )
    root = ids.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("high", "low")],
        F.lit(least).cast("long").alias("host"), F.lit(n_all).cast("long").alias("n_convs"),
    )
    hosts = grouped.select(*NODE, F.col("conv_id").alias("host"), "n_convs").union(root)
    chains = look_up(starts, hosts, NODE, "n_convs").select("conv_id", "leaf", "from_depth", "saved", "host").checkpoint()

    above = F.when(F.col("from_depth") < F.col("depth"), F.col("conv_id")).otherwise(F.col("host"))
    many = (
        shared.join(chains, "conv_id")
        .groupBy(*NODE)
        .agg(
            F.min(F.struct("conv_id", above.alias("parent"))).alias("first"),
            F.count("*").alias("n_convs"),
            F.count_if(~F.col("last") & (F.col("from_depth") <= F.col("depth") + 1)).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.lit(0), F.col("saved") - F.col("said_before"))).alias("saved_tokens"),
        )
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = alone.where("not under_alone").join(chains, "conv_id").withColumn("parent", above)
    tails = tails.select(*marked.columns, "parent").union(alone.where("under_alone").select("*", F.col("conv_id")))
    top = chains.agg(
        F.count_if(F.col("from_depth") == 1).alias("n_children"),
        F.greatest(one, F.sum("leaf")).alias("n_leaves"),
        F.coalesce(F.sum("saved"), none).alias("saved_tokens"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "high", "low"]
    nodes = (
        many.withColumn("conv_id", F.col("first.conv_id")).withColumn("parent_conv_id", F.col("first.parent")).select(columns)
        .union(tails.select("conv_id", "depth", "parent", one, F.when(F.col("last"), none).otherwise(one), one, none, "high", "low"))
        .union(top.where(F.lit(n_all > 0)).select(
            F.lit(least).cast("long"), none, F.lit(None).cast("long"), F.lit(n_all).cast("long"), *top.columns, none, none
        ))
    )
    ends = marked.where("last").select(*NODE, "conv_id", "alone")
    silent = ids.join(ends.select("conv_id"), "conv_id", "left_anti")
    return PrefixTrie(nodes, ends.union(silent.select(none, none, none, "conv_id", F.lit(False))))
