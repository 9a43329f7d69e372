"""Exact nearest vectors by largest inner product, with bounds from segments.

A vector is cut into segments, each told by its mean and deviation.  For two
vectors these give a lower bound of their distance, hence an upper bound of
their inner product: length * (mean * mean + deviation * deviation) summed over
the segments.  Candidates pass a few long segments first, then more short ones;
only the survivors' exact products are computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cellarml.llm.vectors import best_per_query, block_count, block_of, every_block, finite, matrix, valid_vectors

QUERIES = 2_048
CANDIDATES = 8_192


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighed so that the product
    of two rows of statistics bounds the product of the rows from above."""
    cuts = np.unique(np.linspace(0, rows.shape[1], min(segments, rows.shape[1]) + 1).astype(int))
    length = np.diff(cuts).astype(float)
    values = rows.astype(float)
    mean = np.add.reduceat(values, cuts[:-1], axis=1) / length
    square = np.add.reduceat((values - np.repeat(mean, np.diff(cuts), axis=1)) ** 2, cuts[:-1], axis=1) / length
    return np.hstack([mean * np.sqrt(length), np.sqrt(square * length)])


@dataclass
class WholeVectors:
    """Vectors of whole numbers as doubles, and as 64-bit integers where they fit."""

    values: np.ndarray

    def __post_init__(self) -> None:
        self.largest = np.abs(self.values).max(1, initial=0)
        self.whole = np.where(self.largest[:, None] < 2.0**62, self.values, 0).astype(np.int64)


def products(queries: WholeVectors, q: np.ndarray, rows: WholeVectors, r: np.ndarray) -> np.ndarray:
    """Exact products of query number q[i] and row number r[i]: 64-bit integers if they
    surely suffice for all, else Python's."""
    limit = 2.0**62 / rows.values.shape[1]
    if max(queries.largest.max(), 1) * max(rows.largest.max(), 1) < limit:
        return np.einsum("ij,ij->i", queries.whole[q], rows.whole[r])
    small = np.maximum(queries.largest[q], 1) * np.maximum(rows.largest[r], 1) < limit
    out = np.zeros(len(r), object)
    out[small] = np.einsum("ij,ij->i", queries.whole[q[small]], rows.whole[r[small]])
    for i in np.flatnonzero(~small):
        out[i] = sum(int(a) * int(b) for a, b in zip(queries.values[q[i]].tolist(), rows.values[r[i]].tolist(), strict=True))
    return out


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, levels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, product) of the k best rows for each query."""
    if not rows.shape[1]:
        rows, queries = np.zeros((len(rows), 1)), np.zeros((len(queries), 1))
    coarse, *finer = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in levels]
    asked, held = WholeVectors(queries), WholeVectors(rows)
    # Bounds are rounded, by less than this part of both vectors' lengths.
    query_slack, row_slack = 1e-9 * np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    out = []
    for a in range(0, len(queries), 64):
        own = np.arange(a, min(a + 64, len(queries)))
        bound = coarse[0][own] @ coarse[1].T + np.outer(query_slack[own], row_slack) + 1
        bound[query_ids[own][:, None] == ids] = -np.inf
        least = np.full(len(own), -np.inf)
        if (first := 4 * k) < len(rows):
            likely = np.argpartition(-bound, first, axis=1)[:, :first]
            scores = products(asked, np.repeat(own, first), held, likely.ravel()).reshape(len(own), first).astype(float)
            scores[np.isneginf(np.take_along_axis(bound, likely, 1))] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k]
            least[np.isfinite(least)] -= np.abs(least[np.isfinite(least)]) * 1e-12
        q, r = np.nonzero((bound >= least[:, None]) & ~np.isneginf(bound))
        for of_query, of_row in finer:
            closer = np.einsum("ij,ij->i", of_query[own[q]], of_row[r]) + query_slack[own[q]] * row_slack[r] + 1
            keep = closer >= least[q]
            q, r = q[keep], r[keep]
        score = products(asked, own[q], held, r)
        place = np.unique(score, return_inverse=True)[1] if score.dtype == object else score
        order = np.lexsort((ids[r], -place, q))
        q, r, score = q[order], r[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        if score.dtype == object and any(abs(s) >= 1 << 63 for s in score[best]):
            raise OverflowError("the product of two of the nearest vectors does not fit a long")
        out.append((query_ids[own[q[best]]], ids[r[best]], score[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_by_product(
    table: DataFrame, vector: Column | str, is_query: Column, k: int = 10, levels: Sequence[int] = (4, 16)
) -> DataFrame:
    """The k rows with the largest inner product for every query row, itself
    excluded: query_id, rank (from 1), vec_id, score.  Ties go to the smaller id.

    `table` holds vec_id and vectors of whole numbers; `is_query` is a condition on
    vec_id.  Vectors that are null or hold null or non-finite components take
    no part; shorter vectors are filled with zeros; a repeated id counts once.
    An empty table gives no rows.  A score beyond 64 bits fails the search.

    Queries and candidates are dealt into blocks of bounded size; each pair of
    blocks is one task's work.
    """
    rows = valid_vectors(table, finite, vector).checkpoint()
    queries = rows.where(is_query)
    across, down = block_count(rows.count(), CANDIDATES), block_count(queries.count(), QUERIES)
    left = queries.select("vec_id", "vector", block_of("vec_id", down, 1).alias("down"), every_block(across).alias("across"))
    right = rows.select("vec_id", "vector", block_of("vec_id", across, 2).alias("across"), every_block(down).alias("down"))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and held.num_rows:
            candidates = matrix(held["vector"], np.float64)
            wanted = matrix(asked["vector"], np.float64, candidates.shape[1])
            if wanted.shape[1] > candidates.shape[1]:
                candidates = matrix(held["vector"], np.float64, wanted.shape[1])
            found = search_block(wanted, asked["vec_id"].to_numpy(), candidates, held["vec_id"].to_numpy(), k, levels)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = left.groupBy("down", "across").cogroup(right.groupBy("down", "across"))
    return best_per_query(found.applyInArrow(run, "query_id long, vec_id long, score long"), k)
