"""A Merkle manifest of a table: one root digest for all records, and for each
record the proof that leads from its own digest to that root.

Records are ordered within their group; a node is the digest of up to three
consecutive nodes below.  Aligned blocks of records hash their own subtree.  Then
the blocks exchange roots in a butterfly: in each round, three neighbours at
three times the former distance swap theirs and all hash the common parent.  After
the last round every block holds the whole upper proof, so nothing has to be sent
down again.  The roots of the groups are joined to one root in the same way.

Digests are lower-case hexadecimal SHA-256, and parents hash that text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.llm.ordered import running_sums

FANOUT = 3
PROOF = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """The digest of a record's values as text, each with its length in bytes before it;
    null is told apart from every value."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda own, level: digest(F.concat(level["left"], own, level["right"])))


def subtree(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The levels above `nodes`, themselves first: `levels` of them, or up to a single node."""
    found = [nodes]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        below = found[-1]
        runs = ("".join(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT))
        found.append([hashlib.sha256(r.encode()).hexdigest() for r in runs])
    return found


def _block_subtree(rows: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    """A block's rows in order and its levels.  The first block may be the only one of its
    group, which ends at a single node; a full one needs all its levels for that anyway."""
    rows = rows.sort_by("place")
    return rows, subtree(rows["leaf"].to_pylist(), None if rows["block"][0].as_py() == 0 else height)


def _siblings(levels: list[list[str]], n: int, upper: list[dict]) -> pa.ListArray:
    """The proof of each of the `n` first nodes: what stands left and right of its
    ancestors in every level but the top one, and then the levels in `upper`."""
    left, right, at, size = [], [], [], 0
    for i, nodes in enumerate(levels[:-1]):
        for j in range(len(nodes)):
            first = j - j % FANOUT
            left.append("".join(nodes[first:j]))
            right.append("".join(nodes[j + 1 : first + FANOUT]))
        at.append(size + np.arange(n) // FANOUT**i)
        size += len(nodes)
    for level in upper:
        left.append(level["left"])
        right.append(level["right"])
        at.append(np.full(n, size))
        size += 1
    which = pa.array(np.stack(at, axis=1).ravel() if at else np.zeros(0, int))
    sides = [pa.array(x, pa.string()).take(which) for x in (left, right)]
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(at), pa.StructArray.from_arrays(sides, ["left", "right"]))


def _exchange(blocks: DataFrame, step: int, records: int) -> DataFrame:
    """One round: the blocks of a group that lie `step` apart swap roots.  Groups of up
    to `records` records have their root already."""
    digit = F.floor(F.col("block") / step) % FANOUT
    members = F.sort_array(F.collect_list(F.struct(digit.alias("digit"), "root", "real", "proof")))
    met = blocks.groupBy("group", "size", (F.col("block") - digit * step).alias("lowest")).agg(members.alias("members"))
    joined = lambda some: F.array_join(F.transform(some, lambda m: m["root"]), "")
    above = joined(F.col("members"))

    def after(own: Column) -> Column:
        beside = F.struct(
            joined(F.filter("members", lambda m: m["digit"] < own["digit"])).alias("left"),
            joined(F.filter("members", lambda m: m["digit"] > own["digit"])).alias("right"),
        )
        open_ = F.col("size") > records
        return F.struct(
            (F.col("lowest") + own["digit"] * step).alias("block"),
            F.when(~open_, own["root"]).when(above != "", digest(above)).alias("root"),
            own["real"].alias("real"),
            F.when(open_, F.concat(own["proof"], F.array(beside))).otherwise(own["proof"]).alias("proof"),
        )

    return met.select("group", "size", F.inline(F.transform("members", after)))


def _upper_proofs(placed: DataFrame, height: int) -> DataFrame:
    """(group, block, root, proof) of every block of `placed` (group, place, last,
    block, leaf): its group's root and the proof from the block's own root to it."""

    def own_root(rows: pa.Table) -> pa.Table:
        rows, levels = _block_subtree(rows, height)
        return pa.table({"group": rows["group"][:1], "block": rows["block"][:1], "root": levels[-1]})

    leaves = placed.select("group", "block", "place", "leaf").groupBy("group", "block")
    roots = leaves.applyInArrow(own_root, "group string, block long, root string")
    sizes = placed.where("last").select("group", (F.col("place") + 1).alias("size")).checkpoint()
    # Missing blocks take part without a root of their own, so that all can meet in threes.
    steps = [FANOUT**i for i in range(39 - height)]
    width = F.greatest(F.lit(1), *[F.when(F.col("size") > s * FANOUT**height, s * FANOUT) for s in steps])
    numbers = F.sequence(F.lit(0).cast("long"), width - 1)
    blocks = sizes.select("group", "size", F.explode(numbers).alias("block")).join(roots, ["group", "block"], "left")
    blocks = blocks.withColumn("real", F.col("root").isNotNull()).withColumn("proof", F.array().cast(PROOF))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    for step in steps:
        if largest > step * FANOUT**height:
            blocks = _exchange(blocks, step, step * FANOUT**height)
    return blocks.where("real").select("group", "block", "root", "proof").checkpoint()


def _in_blocks(rows: DataFrame, order: Sequence[Column], height: int) -> DataFrame:
    placed = running_sums(rows, "group", order)
    return placed.withColumn("block", F.floor(F.col("place") / FANOUT**height))


def _with_proofs(placed: DataFrame, blocks: DataFrame, keep: Sequence[str], height: int) -> DataFrame:
    """`keep` and the proof of each row, with the other columns of its block."""
    others = [c for c in blocks.columns if c not in ("group", "block", "proof")]

    def run(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, levels = _block_subtree(rows, height)
        own = {c: pa.array([upper[c][0].as_py()] * rows.num_rows, pa.string()) for c in others}
        proof = _siblings(levels, rows.num_rows, upper["proof"][0].as_py())
        return pa.table({**{c: rows[c] for c in keep}, **own, "proof": proof})

    schema = placed.select(*keep).schema
    for c in others:
        schema = schema.add(c, "string")
    schema = schema.add("proof", blocks.schema["proof"].dataType)
    rows = placed.select("group", "block", "place", "leaf", *[c for c in keep if c != "leaf"])
    return rows.groupBy("group", "block").cogroup(blocks.groupBy("group", "block")).applyInArrow(run, schema)


def merkle_proofs(
    records: DataFrame, group: str, key: str, leaf: str, keep: Sequence[str] = (), height: int = 8
) -> DataFrame:
    """One row per record: `key`, the columns in `keep`, leaf, subroot (of its group),
    root (of all groups, by group) and proof, the (left, right) siblings of each level.

    Records are ordered by `key`, null first, then by `leaf`, a digest that is never
    null.  Groups are ordered bytewise as text; records without one come first as a group
    of their own.  Repeated records are leaves of their own.  A group of one record has its
    leaf as subroot, a single group's subroot is the root.  An empty table gives no rows.

    A block holds 3**`height` records; a group of any size spreads over its blocks.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    names = [f"_keep_{i}" for i in range(len(keep) + 1)]
    columns = [F.col(c).alias(n) for c, n in zip((key, *keep), names, strict=True)]
    placed = _in_blocks(
        records.select(named.alias("group"), F.col(leaf).alias("leaf"), *columns), [F.col(names[0]).asc_nulls_first(), F.col("leaf")], height
    )
    blocks = _upper_proofs(placed, height).withColumnRenamed("root", "subroot")
    subroots = blocks.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("subroot").alias("leaf"))
    tops = _in_blocks(subroots, [F.col("name")], height)
    tops = _with_proofs(tops, _upper_proofs(tops, height), ["name"], height).select(F.col("name").alias("group"), "root", F.col("proof").alias("rest"))
    blocks = blocks.join(tops, "group").withColumn("proof", F.concat("proof", "rest")).drop("rest")
    found = _with_proofs(placed, blocks, [*names, "leaf"], height)
    return found.toDF(key, *keep, *found.columns[len(names) :])
