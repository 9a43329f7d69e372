"""Approximate nearest vectors from pruned neighbour graphs.

Vectors are dealt into shards of bounded size.  In each, a directed graph is
grown: a greedy beam search through the graph so far proposes neighbours for the
next vectors, and pruning keeps one only if no kept neighbour is clearly
nearer to it than the vector itself, so edges point in diverse directions.
Queries walk every shard's graph with a beam, and the best finds are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.llm.vectors import best_per_query, block_count, block_of, every_block, finite, matrix, valid_vectors

SHARD = 8_192
QUERIES = 2_048


@dataclass
class NeighbourGraph:
    """Unit-free points and up to `degree` outgoing edges of each; -1: no edge."""

    points: np.ndarray
    edges: np.ndarray
    entry: int

    def search(self, queries: np.ndarray, beam: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` nearest points found for each query, nearest first, and the
        points walked through; -1 fills both up."""
        n = len(queries)
        seen = np.zeros((n, len(self.points) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        ids = np.full((n, beam), -1)
        away = np.full((n, beam), np.inf, np.float32)
        ids[:, 0], seen[:, self.entry] = self.entry, True
        away[:, 0] = ((queries - self.points[self.entry]) ** 2).sum(1)
        walked = np.ones((n, beam), bool)
        walked[:, 0] = False
        path, active = [], np.arange(n)
        while len(active):
            waiting = np.where(walked[active], np.inf, away[active])
            nearest = np.argpartition(waiting, steps, axis=1)[:, :steps]
            some = np.isfinite(np.take_along_axis(waiting, nearest, 1))
            going = some.any(1)
            active, nearest, some = active[going], nearest[going], some[going]
            if not len(active):
                break
            here = np.where(some, np.take_along_axis(ids[active], nearest, 1), -1)
            walked[active[:, None], nearest] = True
            step = np.full((n, steps), -1)
            step[active] = here
            path.append(step)
            ahead = np.where(here[..., None] >= 0, self.edges[here], -1).reshape(len(active), -1)
            ahead.sort(axis=1)
            ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
            ahead[seen[active[:, None], ahead]] = -1
            seen[active[:, None], ahead] = True
            row, col = np.nonzero(ahead >= 0)
            far = np.full(ahead.shape, np.inf, np.float32)
            gap = self.points[ahead[row, col]] - queries[active[row]]
            far[row, col] = np.einsum("ij,ij->i", gap, gap)
            all_ids, all_far = np.hstack([ids[active], ahead]), np.hstack([away[active], far])
            all_walked = np.hstack([walked[active], far == np.inf])
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(all_ids, best, 1)
            away[active] = np.take_along_axis(all_far, best, 1)
            walked[active] = np.take_along_axis(all_walked, best, 1)
        order = np.argsort(away, axis=1, kind="stable")
        return np.take_along_axis(np.where(np.isfinite(away), ids, -1), order, 1), np.hstack(path)


def prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to `degree` diverse neighbours for each point of `own` from its row of
    `proposed` (-1: none): take the nearest, drop all that are `relax` times
    nearer to it than to the point, repeat."""
    proposed = np.sort(np.where(proposed == own[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    vectors = points[proposed]
    away = ((vectors - points[own][:, None]) ** 2).sum(2)
    away[proposed < 0] = np.inf
    open_, each, square = away.copy(), np.arange(len(own)), np.einsum("ijk,ijk->ij", vectors, vectors)
    kept = np.full((len(own), degree), -1)
    for i in range(degree):
        pick = open_.argmin(1)
        has = np.isfinite(open_[each, pick])
        if not has.any():
            break
        kept[has, i] = proposed[each, pick][has]
        between = square + square[each, pick][:, None] - 2 * (vectors @ vectors[each, pick][:, :, None])[..., 0]
        open_[(relax**2 * between <= away) & has[:, None]] = np.inf
        open_[each, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, batch: int = 256) -> NeighbourGraph:
    """Grow a graph over the rows of `points`, batch by batch in a seeded order."""
    points = np.ascontiguousarray(points, np.float32)
    n = len(points)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    # Edges may gather up to twice the degree before they are pruned again.
    graph = NeighbourGraph(points, np.full((n, 2 * degree), -1), entry)
    order = np.random.default_rng(5).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    for a in range(0, n, batch):
        own = order[a : a + batch]
        if a == 0:
            proposed = np.tile(own, (len(own), 1))
        else:
            found, path = graph.search(points[own], beam)
            proposed = np.hstack([found, path])
        new = prune(points, own, proposed, degree, relax)
        graph.edges[own, :degree] = new
        # Every new edge is offered in the other direction too.
        source, target = np.repeat(own, degree), new.ravel()
        source, target = source[target >= 0], target[target >= 0]
        sort = np.argsort(target, kind="stable")
        source, target = source[sort], target[sort]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(touched), int(count.max()) if len(count) else 0), -1)
        offered[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for b in range(0, len(touched), 512):
            some = touched[b : b + 512]
            both = np.hstack([graph.edges[some], offered[b : b + 512]])
            room = (both >= 0).sum(1) <= 2 * degree
            graph.edges[some[room]] = -np.sort(-both[room], axis=1)[:, : 2 * degree]
            if (full := some[~room]).size:
                graph.edges[full, :degree] = prune(points, full, both[~room], degree, relax)
                graph.edges[full, degree:] = -1
    for a in range(0, n, 512):
        own = np.arange(a, min(a + 512, n))
        graph.edges[own, :degree] = prune(points, own, graph.edges[own], degree, relax)
    graph.edges = np.ascontiguousarray(graph.edges[:, :degree])
    return graph


def _lifted(rows: np.ndarray) -> np.ndarray:
    """Rows scaled so that the longest has length 1, with one more component that makes all
    so long: the row nearest to a query (with 0 there) is then the one with the
    largest inner product."""
    rows = rows / max(np.linalg.norm(rows, axis=1).max(), np.finfo(float).tiny)
    return np.hstack([rows, np.sqrt(np.maximum(1 - (rows**2).sum(1), 0))[:, None]])


def _shards(vectors: DataFrame) -> DataFrame:
    """Deal `vectors` into shards of about `SHARD` vectors of similar length.  Among much longer
    ones, the differences between short vectors would be lost in rounding."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    banded = vectors.withColumn("band", F.floor(F.log2(square) / 2 + 0.5))
    # A double has some two thousand binary orders of magnitude, so there are few bands.
    blocks = banded.groupBy("band").agg(F.ceil(F.count("*") / SHARD).alias("blocks"))
    before = F.sum("blocks").over(Window.orderBy("band")) - F.col("blocks")
    placed = banded.join(F.broadcast(blocks.withColumn("before", before)), "band")
    shard = F.col("before") + F.pmod(F.xxhash64("vector", F.lit(3)), F.col("blocks"))
    return placed.select(shard.cast("int").alias("shard"), *vectors.columns)


def build_index(vectors: DataFrame, copies: int, degree: int = 32) -> DataFrame:
    """The graph index of (vec_id, vector): a row per distinct vector with its
    shard, node number, edges, and the `copies` smallest ids that share it
    (no search for fewer results can return another)."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= copies)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()

    def run(rows: pa.Table) -> pa.Table:
        graph = build_graph(_lifted(matrix(rows["vector"], np.float64)), degree)
        node, flat = np.arange(rows.num_rows), {}
        for name in ("vector", "ids"):
            values = rows[name].combine_chunks()
            flat[name] = values.cast(pa.list_(values.type.value_type))
        edges = pa.array(list(graph.edges), pa.list_(pa.int64()))
        return pa.table({"shard": rows["shard"], **flat, "node": node, "entry": node == graph.entry, "edges": edges})

    kind = vectors.schema["vector"].dataType.simpleString()
    return (
        _shards(distinct)
        .groupBy("shard")
        .applyInArrow(run, f"shard int, vector {kind}, ids array<long>, node long, entry boolean, edges array<long>")
        .checkpoint()
    )


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int) -> DataFrame:
    """The k nearest indexed vectors found for each query (vec_id, vector)."""
    shards = index.agg(F.max("shard")).first()[0]
    shards = 1 if shards is None else shards + 1
    blocks = block_count(queries.count(), QUERIES)
    left = queries.select("vec_id", "vector", block_of("vec_id", blocks, 4).alias("block"), every_block(shards).alias("shard"))
    right = index.select("*", every_block(blocks).alias("block"))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and held.num_rows:
            held = held.sort_by("node")
            rows, wanted = matrix(held["vector"], np.float64), matrix(asked["vector"], np.float64)
            width = max(rows.shape[1], wanted.shape[1])
            rows, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, wanted))
            entry = int(np.flatnonzero(held["entry"].to_numpy())[0])
            graph = NeighbourGraph(_lifted(rows).astype(np.float32), matrix(held["edges"], np.int64), entry)
            ids, asked_ids = matrix(held["ids"], np.int64), asked["vec_id"].to_numpy()
            some = np.arange(ids.shape[1]) < held["ids"].combine_chunks().value_lengths().to_numpy()[:, None]
            for a in range(0, len(wanted), 256):
                own = wanted[a : a + 256]
                unit = own / np.linalg.norm(own, axis=1, keepdims=True)
                found, _ = graph.search(np.pad(unit, ((0, 0), (0, 1))).astype(np.float32), beam)
                q, at = np.nonzero(found >= 0)
                node = found[q, at]
                score = np.einsum("ij,ij->i", own[q], rows[node])
                pair, copy = np.nonzero(some[node])
                query, row, score = asked_ids[a + q[pair]], ids[node[pair], copy], score[pair]
                other = query != row
                query, row, score = query[other], row[other], score[other]
                order = np.lexsort((row, -score, query))
                query, row, score = query[order], row[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                out.append((query[best], row[best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
    return best_per_query(found.applyInArrow(run, "query_id long, vec_id long, score double"), k)


def nearest_by_graph(table: DataFrame, vector: str, is_query: Column, k: int = 20, beam: int = 96) -> DataFrame:
    """About the k rows with the largest inner product for every query row,
    itself excluded: query_id, rank (from 1), vec_id and the exact score.

    `is_query` is a condition on vec_id.  Null and zero vectors and those with
    null or non-finite components take no part; shorter vectors are filled with
    zeros; a repeated id counts once.  An empty table gives no rows.
    """
    rows = valid_vectors(table, finite, vector).where(F.exists("vector", lambda x: x != 0)).checkpoint()
    return search_index(build_index(rows, k + 1), rows.where(is_query), k, max(beam, 2 * k))
