"""Bounded samples of labelled documents, and models fitted on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LABELS = 1_000
_STEPS = 1 << 30


def label_counts(labels: DataFrame) -> DataFrame:
    """(label, n) of the non-null labels as text.  More than `MOST_LABELS` values are
    refused, as then the column holds something else than classes."""
    counts = labels.where("label is not null").groupBy(F.col("label").cast("string").alias("label")).agg(F.count("*").alias("n"))
    counts = counts.limit(MOST_LABELS + 1).checkpoint()
    if counts.count() > MOST_LABELS:
        raise ValueError(f"more than {MOST_LABELS} different labels")
    return counts


def label_shares(labels: DataFrame) -> dict[str, float]:
    """Each label's part of all labelled documents."""
    counts = {r["label"]: r["n"] for r in label_counts(labels).collect()}
    return {k: n / sum(counts.values()) for k, n in counts.items()}


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """About `per_label` documents of each label: doc_id, text, label.

    `labels` holds (doc_id, label).  Documents are drawn by a hash of their id, so
    reruns agree; null, empty and longer texts than `max_chars` are passed over,
    which bounds the sample's size.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("string").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(_STEPS))
    chosen = known.join(F.broadcast(label_counts(labels)), "label").where(draw * F.col("n") < _STEPS * per_label)
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    # The sample's size is bounded by its parameters, so every task can hold its ids.
    return texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")


@lru_cache(maxsize=1)
def _unpacked(packed: bytes) -> Any:
    return pickle.loads(packed)


@dataclass(frozen=True)
class SharedModel:
    """A fitted model for all tasks.  It stays packed on the driver; a Python worker unpacks
    the model it works with and forgets the one before."""

    packed: Broadcast

    @property
    def value(self) -> Any:
        return _unpacked(self.packed.value)


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> SharedModel:
    """What `fit` makes of a bounded sample, for all tasks.  One task fits; only the
    model passes through the driver."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], names=["model"])

    rows = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "label")
    rows = rows.repartition(1).sortWithinPartitions("doc_id", "text", "label")
    found = rows.mapInArrow(run, "model binary").collect()
    packed = bytes(found[0]["model"]) if found else pickle.dumps(fit(schema.empty_table()))
    return SharedModel(sample.sparkSession.sparkContext.broadcast(packed))
