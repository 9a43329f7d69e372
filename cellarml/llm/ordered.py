"""Running sums over the ordered rows of groups, however large a group is.

The table is sorted into ranges, so a large group spreads over many partitions.
Each partition first tells how far its last group has come; from these few rows
the next partition knows what its first group brings along (a prefix scan).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WRAP = (1 << 64) - 1


@dataclass
class _Place:
    """Where a group stands after some of its rows."""

    key: int
    rows: int
    sums: list[int]


def _terms_before(batch: pa.RecordBatch, at: _Place | None, columns: Sequence[str], bases: Sequence[int]):
    """Per row its place in the group and the sums before and with it; and the
    last row's group."""
    key = batch["_key"].to_numpy()
    n = len(key)
    new = np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    new[0] = at is None or key[0] != at.key
    starts = np.flatnonzero(new)
    begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    carried = np.arange(n) < (starts[0] if len(starts) else n)
    place = np.arange(n) - begin
    sums = []
    for i, (column, base) in enumerate(zip(columns, bases, strict=True)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        term = batch[column].to_numpy().view(np.uint64) * np.cumprod(powers, dtype=np.uint64)[place]
        if at is not None:
            term[carried] *= np.uint64(pow(base, at.rows, 1 << 64))
        total = np.cumsum(term, dtype=np.uint64)
        total -= (total - term)[begin]
        if at is not None:
            total[carried] += np.uint64(at.sums[i])
        sums.append((total - term, total))
    if at is not None:
        place[carried] += at.rows
    return place, sums, _Place(int(key[-1]), int(place[-1]) + 1, [int(total[-1]) for _, total in sums])


def running_sums(
    rows: DataFrame, group: str, order: Sequence[Column], sums: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    """`rows` with `place` (from 0) in their group, `last` for its last row and,
    for each `name: (column, base)` in `sums`, two columns: `name`, the sum
    of column * base**place up to the row, and `name_before`, without the row.

    Base 1 adds up plain numbers; an odd base makes a digest of the order
    too.  Sums are taken modulo 2**64; their columns must be long and never
    null.  Rows without a group form one.  Rows that `order` leaves equal take any order.
    An empty table gives no rows.
    """
    sums = dict(sums or {})
    columns, bases = [c for c, _ in sums.values()], [b for _, b in sums.values()]
    key = F.col(group).asc_nulls_first()
    dealt = (
        rows.withColumn("_key", F.xxhash64(group))
        .repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, part, whole = None, None, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            if first is None:
                first, part = batch["_key"][0].as_py(), batch["_part"][0].as_py()
            *_, at = _terms_before(batch, at, columns, bases)
            whole = whole and at.key == first and (batch["_key"].to_numpy() == first).all()
        if at is not None:
            signed = np.array(at.sums, np.uint64).view(np.int64).tolist()
            row = {"part": part, "first": first, "last": at.key, "whole": bool(whole), "rows": at.rows, "sums": signed}
            kinds = {"part": pa.int32(), "whole": pa.bool_(), "sums": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_pylist([row], pa.schema([(k, kinds.get(k, pa.int64())) for k in row]))

    needed = dealt.select("_key", "_part", *dict.fromkeys(columns))
    found = needed.mapInArrow(ends, "part int, first long, last long, whole boolean, rows long, sums array<long>")
    brought: dict[int, _Place | None] = {}
    follows: dict[int, int] = {}
    at, before = None, None
    for r in sorted(found.collect(), key=lambda r: r["part"]):  # one row per partition
        brought[r["part"]], own = at, _Place(r["last"], r["rows"], [s & _WRAP for s in r["sums"]])
        if r["whole"] and at is not None and at.key == own.key:
            own.sums = [(a + pow(b, at.rows, 1 << 64) * s) & _WRAP for a, b, s in zip(at.sums, bases, own.sums, strict=True)]
            own.rows += at.rows
        if before is not None:
            follows[before] = r["first"]
        at, before = own, r["part"]

    kept = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, part = None, None, None

        def out(batch: pa.RecordBatch, place: np.ndarray, totals: list, follow: int | None) -> pa.RecordBatch:
            key = batch["_key"].to_numpy()
            last = np.ones(len(key), bool)
            last[:-1] = key[1:] != key[:-1]
            last[-1] = follow is None or key[-1] != follow
            both = [pa.array(x.view(np.int64)) for before, total in totals for x in (total, before)]
            return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(place), pa.array(last), *both], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            if part is None:
                part = batch["_part"][0].as_py()
                at = brought[part]
            if held is not None:
                yield out(*held, batch["_key"][0].as_py())
            place, totals, at = _terms_before(batch, at, columns, bases)
            held = batch, place, totals
        if held is not None:
            yield out(*held, follows.get(part))

    added = [x for name in sums for x in (name, f"{name}_before")]
    names = [*kept, "place", "last", *added]
    schema = rows.select("*").schema.add("place", "long").add("last", "boolean")
    for name in added:
        schema = schema.add(name, "long")
    return dealt.mapInArrow(run, schema)


def look_up(rows: DataFrame, table: DataFrame, on: Sequence[str], size: str) -> DataFrame:
    """`rows` left-joined with `table`, which has one row per key `on` and in
    `size` at least the number of `rows` with that key; `size` is dropped.

    Keys that hold a thousandth of all sizes or more, a thousand at most, are sent to
    every task; the others are joined by key.  So no task gets all rows of a hot key,
    nor those that have none.
    """
    table = table.checkpoint()
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * 1000 >= total
    some, rest = table.where(hot).drop(size), table.where(~hot).drop(size)
    names = [c for c in table.columns if c not in (*on, size)]
    near = rows.join(F.broadcast(some.withColumn("_hot", F.lit(True))), list(on), "left")
    keyed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    found = near.where(F.col("_hot") | ~keyed).select(*rows.columns, *names)
    far = near.where(F.col("_hot").isNull() & keyed).select(*rows.columns).join(rest, list(on), "left")
    return found.unionByName(far.select(*rows.columns, *names))
