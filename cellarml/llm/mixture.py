"""Mix the sources of a corpus to target weights by capped water-filling.

Every source wants its weight's share of all words but can supply at most
`max_epochs` times its own.  What the capped sources leave is shared among the
others by weight until nobody is above their cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RUN = 5_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _group(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Weigh `sources` (one row per source) in turn by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, F.pmod(turn, F.lit(len(weights)))))


def source_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to rows of (source_size, weight).

    With the sources in order of cap over weight, the water level is the
    highest that results when the first k of them are capped; a source gets the
    lower of its cap and its weight times that level.  The table holds one row
    per source, so the unpartitioned windows stay small.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), "source")
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    levels = sizes.withColumn("_level", (total - capped) / open_weight)
    level = F.max("_level").over(everything)
    return levels.withColumn("target", F.least(cap, F.col("weight") * level)).drop("_level")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per document with the words the mix takes of it.

    Columns: those named in `keep`, then size, source_size, target (both of the
    document's source), whole (full repetitions), part (words of one further
    repetition) and taken = whole * size + part.

    All documents of a source are repeated equally often; the rest of its target is
    filled with further whole documents in a seeded order, of which the last one
    is cut, so a source's taken words equal its target but for rounding.
    Null texts and texts of white space have size 0 and are never taken from;
    documents without a source form a source of their own.  An empty table
    gives no rows.

    The seeded order is a hash cut into runs: a run's offset comes from the sums
    of the runs before it, so no task holds a whole source.
    """
    runs = max(1, documents.count() // ROWS_PER_RUN)
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = documents.select(
        *[F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)],
        F.col("doc_id").alias("_id"),
        F.col("source").alias("source"),
        _group(F.col("source")).alias("_group"),
        word_count(F.col("text")).alias("size"),
        draw.alias("_draw"),
        F.pmod(F.shiftright(draw, 20), F.lit(runs)).alias("_run"),
    )
    run_sizes = sized.groupBy("_group", "source", "_run").agg(F.sum("size").alias("_words")).checkpoint()
    sources = run_sizes.groupBy("_group", "source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights), max_epochs).select("_group", "source_size", "target")
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = run_sizes.select(
        "_group", "_run", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")
    ).join(targets, "_group")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    quota = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    order = Window.partitionBy("_group", "_run").orderBy("_draw", "_id", "size")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    left = quota - F.col("_before") - running
    return (
        sized.join(offsets, ["_group", "_run"])
        .withColumn("whole", whole.cast("long"))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long"))
        .select(
            *[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)],
            "size",
            "source_size",
            "target",
            "whole",
            "part",
            (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, in the columns of `documents`: a row for every
    repetition, the last one of a source cut after its share of words."""
    columns = documents.columns
    mixed = mix_sources(documents, keep=columns, **options)
    names = [f"_column_{i}" for i in range(len(columns))]
    mixed = mixed.toDF(*names, *mixed.columns[len(columns) :])
    text = F.col(names[columns.index("text")])
    # Each piece is a word with the white space before it.
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col("_copy") <= F.col("whole"), text).when(F.col("part") == F.col("size"), text)
    cut = cut.otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), ""))
    copies = F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)
    return (
        mixed.where(copies > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
        .select(*[(cut if c == "text" else F.col(n)).alias(c) for n, c in zip(names, columns, strict=True)])
    )
