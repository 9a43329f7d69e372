"""Score quality by a vote of the nearest labelled documents in latent space.

Documents become TF-IDF vectors over frequent terms, projected on the leading
singular vectors of a labelled sample (latent semantic analysis).  The sample's
own short vectors are sent to every task, where each block of documents is
compared with all of them by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.samples import SharedModel, fit_in_task, label_shares, labelled_sample
from cellarml.llm.tokens import WORD, Runs, text_runs

REPEATED = np.uint64(1)


def document_terms(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every run, and a common term for every word that only
    repeats the word before it."""
    hashes = runs.hashes()
    words = np.flatnonzero(runs.kind == WORD)
    again = words[1:][(hashes[words[1:]] == hashes[words[:-1]]) & (runs.doc[words[1:]] == runs.doc[words[:-1]])]
    doc = np.concatenate([runs.doc, runs.doc[again]])
    return doc, np.concatenate([hashes, np.full(len(again), REPEATED)])


@dataclass
class LatentVotes:
    """Labelled documents as unit vectors in latent space."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    axes: np.ndarray  # (terms, dimensions)
    vectors: np.ndarray  # (examples, dimensions)
    good: np.ndarray  # 0 or 1
    worth: np.ndarray  # documents that an example stands for
    base: float  # share of good documents
    neighbours: int

    def weigh(self, runs: Runs) -> np.ndarray:
        """TF-IDF rows of unit length, (texts, terms); each count is taken
        relative to the text's length."""
        doc, term = document_terms(runs)
        out = np.zeros((runs.n, len(self.terms)), np.float32)
        if not len(self.terms) or not len(doc):
            return out
        at = np.searchsorted(self.terms, term)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == term
        counts = np.bincount(doc[known] * len(self.terms) + at[known], minlength=out.size)
        out = np.sqrt(counts.reshape(out.shape).astype(np.float32)) * self.idf
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = rows @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """Per (lower-case) text the belief that its quality is good."""
        out = np.full(len(texts), self.base)
        if not len(self.vectors):
            return out
        k = min(self.neighbours, len(self.vectors))
        for runs in text_runs(texts):
            rows = self.project(self.weigh(runs))
            for a in range(0, runs.n, block):
                own = rows[a : a + block]
                cosine = own @ self.vectors.T
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float)
                weight = weight / (1.05 - np.minimum(weight, 1)) * self.worth[near]
                vote = ((weight * self.good[near]).sum(1) + 0.1 * self.base) / (weight.sum(1) + 0.1)
                known = own.any(1)
                out[runs.first + a : runs.first + a + len(own)][known] = vote[known]
        return out


def fit_votes(
    sample: pa.Table, shares: dict[str, float], terms: int = 2048, dimensions: int = 64, neighbours: int = 15
) -> LatentVotes:
    """Learn the latent space from a sample (text, label '0' or '1') of lower-case
    texts: the `terms` terms found in most documents and `dimensions` axes.
    `shares` gives each label's part of all labelled documents."""
    texts = pa.array(sample["text"].to_pylist(), pa.large_string())
    good = np.array([x == "1" for x in sample["label"].to_pylist()], bool)
    n = len(good)
    found = [np.zeros(0, np.uint64)]
    for runs in text_runs(texts):
        doc, term = document_terms(runs)
        order = np.lexsort((term, doc))
        doc, term = doc[order], term[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
        found.append(term[new])
    known, spread = np.unique(np.concatenate(found), return_counts=True)
    chosen = np.sort(np.lexsort((known, -spread))[:terms])
    total = max(sum(shares.values()), 1e-9)
    base = shares.get("1", 0.0) / total
    worth = np.where(good, base / max(good.sum(), 1), shares.get("0", 0.0) / total / max((~good).sum(), 1)) * n
    idf = np.log(1 + n / np.maximum(spread[chosen], 1)).astype(np.float32)
    votes = LatentVotes(
        known[chosen], idf, np.zeros((len(chosen), 0), np.float32), np.zeros((0, 0), np.float32),
        good.astype(float), worth, base, neighbours,
    )
    if not len(chosen):
        return votes
    rows = np.concatenate([votes.weigh(runs) for runs in text_runs(texts)])
    _, axes = np.linalg.eigh(rows.T @ rows)
    votes.axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions])
    votes.vectors = votes.project(rows)
    return votes


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3_000,
    max_chars: int = 20_000,
    neighbours: int = 15,
    terms: int = 2048,
    dimensions: int = 64,
) -> SharedModel:
    """The votes of about `examples_per_label` documents of each label in
    `labels` (doc_id, label 0 or 1), none longer than `max_chars`, for all tasks.

    The `terms` terms found in most of these examples span the space, which has
    `dimensions` axes; other terms of a text do not count."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    shares = label_shares(labels)
    sample = labelled_sample(lowered, labels, examples_per_label, max_chars)
    return fit_in_task(sample, lambda rows: fit_votes(rows, shares, terms, dimensions, neighbours))


def score_quality(documents: DataFrame, votes: SharedModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from
    `threshold` on).

    Null and empty texts and those without a known term get the share of good
    documents.  Repeated rows are scored each; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = votes.value.score(batch.column(1))
            columns = [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    return lowered.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def keep_good(documents: DataFrame, votes: SharedModel, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality scores `threshold` or more, with all columns.

    Null and empty texts score the share of good documents, so they stay if that reaches
    `threshold`.  Repeated rows are judged alike; an empty table stays empty."""

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(votes.value.score(texts) >= threshold)

    return documents.where(good(F.lower("text")))
